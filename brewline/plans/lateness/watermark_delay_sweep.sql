WITH arrivals AS (${web_arrivals}), delays AS (
    SELECT unnest([0, 5, 15, 60, 300, 3600, 86400]) AS delay_seconds
)
SELECT delay_seconds, count(window_end) AS late_orders,
       count(window_end) / (SELECT nullif(count(*), 0) FROM arrivals) AS late_share,
       coalesce(sum(total_amount), 0) AS late_revenue,
       count(DISTINCT (window_end, coffee)) FILTER (window_end IS NOT NULL) AS affected_windows
FROM delays LEFT JOIN arrivals ON window_end <= newest_before - to_seconds(delay_seconds)
GROUP BY 1
