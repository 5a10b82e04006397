WITH baselines AS (
    SELECT *, count(*) OVER recent AS n, sum(revenue) OVER recent AS total,
           sum(revenue * revenue) OVER recent AS squares, avg(revenue) OVER recent AS mean,
           stddev_pop(revenue) OVER recent AS deviation
    FROM (${minute_revenue})
    WINDOW recent AS (
        PARTITION BY product ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT window_start, product, revenue::DOUBLE AS sum_total_amount, n::INTEGER AS baseline_minutes,
       mean AS baseline_mean, deviation AS baseline_stddev, (revenue - mean) / deviation AS z_score
FROM baselines
WHERE n >= 10 AND n * squares > total * total
  AND (n * revenue - total) * (n * revenue - total) > 9 * (n * squares - total * total)
