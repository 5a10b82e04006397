SELECT product, date_trunc('minute', event_time) AS window_start, sum(total_amount) AS revenue
FROM shop_orders
WHERE event_time IS NOT NULL AND total_amount IS NOT NULL
GROUP BY ALL
