SELECT ${window:hour}, nullif(product, '') AS product, ${total_stats}
FROM shop_orders
WHERE window_end <= ${watermark:shop_orders}
GROUP BY 1, 2, 3
