WITH received AS (
    SELECT * FROM (${decoded_web})
    WHERE reason IS NULL AND arrived_at >= TIMESTAMP '2024-12-23 08:00:30'
)
${job_stats:coffee}
