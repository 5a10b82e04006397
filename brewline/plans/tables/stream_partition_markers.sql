WITH stored AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY r_year, r_month, r_day) AS created_at,
           max(arrived_at) OVER () AS final_time
    FROM (SELECT ${stored_day}, arrived_at FROM shop_orders)
)
SELECT r_year, r_month, r_day, created_at, created_at + INTERVAL 1 HOUR AS due_at,
       created_at + INTERVAL 1 HOUR <= final_time AS has_marker, count(*) AS orders,
       count(*) FILTER (arrived_at > created_at + INTERVAL 1 HOUR) AS orders_after_due
FROM stored
GROUP BY 1, 2, 3, 4, 5, 6
