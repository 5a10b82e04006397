WITH received AS (
    SELECT source_partition::BIGINT AS topic_partition, event_time, total_amount,
           date_trunc('minute', arrived_at) AS delivery, ${window:minute}
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL AND event_time IS NOT NULL
), marks AS (
    SELECT topic_partition, delivery,
           max(max(event_time)) OVER (PARTITION BY topic_partition ORDER BY delivery) AS mark
    FROM received
    GROUP BY 1, 2
), asked AS (
    SELECT delivery,
           unnest((SELECT list(DISTINCT topic_partition) FROM received)) AS topic_partition
    FROM (SELECT DISTINCT delivery FROM received)
), met AS (
    SELECT asked.delivery, max(mark) - INTERVAL 5 SECOND AS fastest,
           min(mark) - INTERVAL 5 SECOND AS slowest
    FROM asked ASOF JOIN marks
      ON asked.topic_partition = marks.topic_partition AND asked.delivery > marks.delivery
    GROUP BY 1
)
SELECT topic_partition, count(*) AS timed_orders,
       count(*) FILTER (window_end <= fastest) AS late_orders_by_fastest,
       coalesce(sum(total_amount) FILTER (window_end <= fastest), 0)::DOUBLE
           AS late_revenue_by_fastest,
       count(*) FILTER (window_end <= slowest) AS late_orders_by_slowest,
       coalesce(sum(total_amount) FILTER (window_end <= slowest), 0)::DOUBLE
           AS late_revenue_by_slowest
FROM received LEFT JOIN met USING (delivery)
GROUP BY 1
