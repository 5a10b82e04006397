SELECT ${window:minute}, product, ${total_stats}, count(*) AS orders,
       count(DISTINCT arrived_at::DATE) AS revisions
FROM shop_orders
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
