SELECT ${window:minute}, nullif(coffee, '') AS coffee, ${total_stats}
FROM (${priced_web_orders})
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
