WITH priced AS (${priced_web_orders})
SELECT ${window:minute}, coffee, ${total_stats}, count(*) AS orders
FROM (${delivered_daily:priced})
WHERE NOT is_late AND window_end <= ${watermark:priced}
GROUP BY 1, 2, 3
