WITH windows AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM shop_orders
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, product, ${total_stats},
       count(*) AS orders
FROM windows
WHERE window_end <= ${watermark:shop_orders}
GROUP BY 1, 2, 3
