WITH minutes AS (
    SELECT ${window:minute}, count(*) AS orders
    FROM web_orders
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
), reached AS (
    SELECT watermark_time, min(arrived_at) AS closed_at
    FROM (
        SELECT arrived_at,
               max(event_time) OVER (ORDER BY arrived_at) - INTERVAL 5 SECOND AS watermark_time
        FROM web_orders
        WHERE event_time IS NOT NULL
    )
    GROUP BY 1
)
SELECT window_start, orders, closed_at,
       (epoch_us(closed_at) - epoch_us(window_end)) // 1000 AS wait_ms
FROM minutes ASOF LEFT JOIN reached ON window_end <= watermark_time
