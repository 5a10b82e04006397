-- What a job writes for the rows of "received" when they come as one delivery.
SELECT ${window:minute}, nullif($arg, '') AS $arg, ${total_stats}, count(*) AS stored_orders
FROM received
WHERE date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= ${watermark:received}
GROUP BY 1, 2, 3
