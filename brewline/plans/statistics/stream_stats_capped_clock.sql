WITH capped AS (
    SELECT * REPLACE (
        if(event_time > arrived_at, date_trunc('millisecond', arrived_at), event_time) AS event_time
    )
    FROM (${priced_web_orders})
)
SELECT ${window:minute}, coffee, ${total_stats}, count(*) AS orders
FROM (${delivered_daily:capped})
WHERE NOT is_late AND window_end <= ${watermark:capped}
GROUP BY 1, 2, 3
