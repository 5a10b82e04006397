WITH shop AS (
    SELECT 'shop' AS channel, event_time, product, total_amount
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL
), web AS (
    SELECT 'web' AS channel, event_time, coffee AS product, total_amount
    FROM (${decoded_web})
    WHERE reason IS NULL
)
SELECT ${window:minute}, product, ${total_stats},
       count(*) FILTER (channel = 'shop') AS shop_count,
       count(*) FILTER (channel = 'web') AS web_count
FROM (FROM shop UNION ALL FROM web)
WHERE window_end <= ${watermark:shop} AND window_end <= ${watermark:web}
GROUP BY 1, 2, 3
