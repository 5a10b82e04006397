WITH received AS (
    SELECT event_time, product, total_amount
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL
)
SELECT ${window:minute}, nullif(product, '') AS product, ${total_stats}, count(*) AS stored_orders
FROM (FROM received UNION ALL SELECT event_time, product, total_amount FROM (${repaired_shop}))
WHERE window_end <= ${watermark:received}
GROUP BY 1, 2, 3
