WITH received AS (
    SELECT arrived_at, reason, CASE WHEN reason IS NULL THEN event_time END AS event_time
    FROM (${decoded_shop:topic_messages})
)
SELECT arrived_at::DATE AS delivery_date, count(*) AS messages, count(reason) AS unreadable,
       count(*) FILTER (reason IS NULL AND event_time IS NULL) AS no_event_time,
       count(*) FILTER (is_late) AS late_orders,
       count(event_time) FILTER (NOT is_late) AS counted_orders,
       max(max(event_time)) OVER (ORDER BY arrived_at::DATE) - INTERVAL 5 SECOND AS watermark_time
FROM (${delivered_daily:received})
GROUP BY 1
