WITH active AS (
    SELECT 'shop' AS channel, product, ${window:minute} FROM shop_orders
    UNION
    SELECT 'web' AS channel, coffee, ${window:minute} FROM web_orders
)
SELECT channel, product, window_end AS silence_start,
       lead(window_start) OVER (PARTITION BY channel, product ORDER BY window_start) AS silence_end,
       date_diff('minute', silence_start, silence_end) AS silent_minutes
FROM active
WHERE window_start IS NOT NULL
QUALIFY silent_minutes >= 15
