WITH minutes AS (
    SELECT ${window:minute}, product, count(*) AS orders, bool_and(is_late) AS all_late,
           sum(total_amount) FILTER (NOT is_late) AS in_time_sum, sum(total_amount) AS full_sum
    FROM (${delivered_daily:shop_orders})
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2, 3
), judged AS (
    SELECT *, CASE WHEN window_end > ${watermark:shop_orders} THEN 'open'
                   WHEN all_late THEN 'missing'
                   WHEN in_time_sum IS DISTINCT FROM full_sum THEN 'differs' END AS status
    FROM minutes
)
SELECT window_start, product, status, orders,
       CASE WHEN status = 'differs' THEN in_time_sum::DOUBLE END AS written_sum,
       full_sum::DOUBLE AS true_sum
FROM judged
WHERE status IS NOT NULL
