WITH received AS (
    SELECT * FROM (${decoded_shop:shard_records})
    WHERE reason IS NULL AND arrived_at >= TIMESTAMP '2024-12-23 08:00:30'
)
${job_stats:product}
