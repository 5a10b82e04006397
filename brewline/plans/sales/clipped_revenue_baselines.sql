WITH RECURSIVE passes AS (
    SELECT product, hour(window_start)::INTEGER AS hour_of_day, count(*) AS all_minutes,
           list(revenue) AS kept, 0 AS rounds
    FROM (${minute_revenue})
    GROUP BY 1, 2
    UNION ALL
    SELECT product, hour_of_day, all_minutes,
           list_filter(
               kept,
               lambda x: (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
           ) AS inliers,
           rounds + 1
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS total,
               list_sum(list_transform(kept, lambda x: x * x)) AS squares
        FROM passes
    )
    WHERE len(inliers) < n
)
SELECT product, hour_of_day, all_minutes, len(kept) AS kept_minutes, rounds,
       list_avg(kept) AS baseline_mean, list_stddev_pop(kept) AS baseline_stddev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY product, hour_of_day)
