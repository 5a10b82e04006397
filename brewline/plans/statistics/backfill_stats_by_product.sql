SELECT ${window:minute}, nullif(product, '') AS product, ${total_stats}
FROM shop_orders
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
