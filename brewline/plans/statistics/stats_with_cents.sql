WITH received AS (
    SELECT event_time, product, total_amount AS whole_amount,
           try_cast(fields['total_amount'] ->> '$' AS DOUBLE) AS total_amount
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL AND event_time IS NOT NULL
)
SELECT ${window:minute}, product, ${total_stats}, sum(whole_amount)::BIGINT AS sum_whole_amount,
       count(*) FILTER (whole_amount <> total_amount) AS orders_with_cents
FROM received
GROUP BY 1, 2, 3
