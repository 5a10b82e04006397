WITH received AS (
    SELECT *, ${window:minute}, arrived_at < TIMESTAMP '2025-01-01 00:00:30' AS before_stop
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL
), first_run AS (
    SELECT * FROM received WHERE before_stop
), judged AS (
    SELECT window_start, window_end, nullif(product, '') AS product,
           before_stop OR coalesce(window_end > closed_at_stop, true) AS counted,
           CASE WHEN counted THEN total_amount END AS total_amount
    FROM (SELECT *, ${watermark:first_run} AS closed_at_stop FROM received)
    WHERE window_end <= ${watermark:received}
)
SELECT window_start, window_end, product, ${total_stats}, count(*) AS stored_orders
FROM judged
GROUP BY ALL
HAVING bool_or(counted)
