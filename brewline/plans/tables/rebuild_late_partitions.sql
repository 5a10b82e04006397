SELECT ${event_day},
       count(*) FILTER (arrived_at < TIMESTAMP '2025-01-01 00:00:30') AS orders_before,
       count(*) AS orders_after, orders_after > orders_before AS rewritten,
       sum(total_amount) AS revenue_after
FROM (${priced_web_orders})
GROUP BY 1, 2, 3
