WITH windows AS (
    SELECT 'hour' AS grain, ${window:hour}, * FROM (${priced_web_orders})
    UNION ALL
    SELECT 'day' AS grain, ${window:day}, * FROM (${priced_web_orders})
)
SELECT grain, window_start, window_end, grouping(coffee) = 1 AS all_coffees, coffee,
       count(*) AS orders, count(DISTINCT date_trunc('minute', event_time)) AS active_minutes,
       ${total_stats}
FROM windows
WHERE event_time IS NOT NULL
GROUP BY grain, window_start, window_end, ROLLUP (coffee)
