WITH runs AS (
    SELECT *, ${window:minute},
           CASE WHEN arrived_at < TIMESTAMP '2025-01-01 00:00:30' THEN 1
                WHEN arrived_at >= TIMESTAMP '2025-01-01 00:02:30' THEN 2 END AS run_no
    FROM (${decoded_web})
    WHERE reason IS NULL
), closed AS (
    SELECT * FROM runs
    WHERE run_no IS NOT NULL
    QUALIFY window_end <= max(event_time) OVER (PARTITION BY run_no) - INTERVAL 5 SECOND
)
SELECT run_no, window_start, window_end, nullif(coffee, '') AS coffee, ${total_stats}
FROM closed
GROUP BY 1, 2, 3, 4
