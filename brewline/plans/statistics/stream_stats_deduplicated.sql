WITH once AS (
    SELECT * FROM (${priced_web_orders})
    QUALIFY myuuid IS NULL
         OR row_number() OVER (PARTITION BY myuuid, event_time, coffee, num_ordered) = 1
)
SELECT ${window:minute}, coffee, ${total_stats}, count(*) AS orders
FROM once
WHERE window_end <= ${watermark:web_orders}
GROUP BY 1, 2, 3
