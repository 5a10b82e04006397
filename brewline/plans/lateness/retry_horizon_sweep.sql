WITH sent AS (
    SELECT arrived_at, total_amount, (myuuid, event_time, coffee, num_ordered) AS content,
           min(arrived_at) OVER (PARTITION BY myuuid, event_time, coffee, num_ordered) AS first_seen
    FROM (${priced_web_orders})
    WHERE myuuid IS NOT NULL
), horizons AS (
    SELECT unnest([0, 5, 15, 60, 300, 3600, 86400]) AS horizon_seconds
)
SELECT horizon_seconds, count(arrived_at) AS missed_retries,
       coalesce(sum(total_amount), 0) AS repeated_revenue,
       count(DISTINCT content) FILTER (arrived_at IS NOT NULL) AS affected_orders
FROM horizons LEFT JOIN sent ON arrived_at > first_seen + to_seconds(horizon_seconds)
GROUP BY 1
