WITH aged AS (
    SELECT 'shop' AS channel, total_amount::DOUBLE AS total_amount, arrived_at,
           [nullif(r_year, ''), nullif(r_month, ''), nullif(r_day, '')] AS folder,
           min(arrived_at) OVER (PARTITION BY folder) AS created_at
    FROM shop_orders
    UNION ALL
    SELECT 'web', total_amount, arrived_at, [event_time::DATE::VARCHAR] AS folder,
           min(arrived_at) OVER (PARTITION BY folder)
    FROM (${priced_web_orders})
), candidates AS (
    SELECT channel, unnest([1, 6, 24, 48, 72, 168]) AS delay_hours
    FROM (VALUES ('shop'), ('web')) AS channels(channel)
), judged AS (
    SELECT *, arrived_at > created_at + to_hours(delay_hours) AS is_late
    FROM candidates LEFT JOIN aged USING (channel)
)
SELECT channel, delay_hours, count(*) FILTER (is_late) AS late_orders,
       late_orders / nullif(count(arrived_at), 0) AS late_share,
       coalesce(sum(total_amount) FILTER (is_late), 0) AS late_revenue,
       count(DISTINCT folder) FILTER (is_late) AS affected_partitions
FROM judged
GROUP BY 1, 2
