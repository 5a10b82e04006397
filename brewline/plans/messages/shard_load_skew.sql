WITH records AS (
    SELECT *, date_trunc('hour', arrived_at) AS hour_start
    FROM (
        SELECT 'shard_records' AS source_table, * FROM shard_records
        UNION ALL
        SELECT 'web_records', * FROM web_records
    )
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, hour_start) AS in_hour,
           count(*) OVER (
               PARTITION BY source_table, shard_id, date_trunc('second', arrived_at)) AS in_second,
           count(*) OVER (PARTITION BY source_table, hour_start, shard_id, partition_key) AS of_key
    FROM records
)
SELECT source_table, hour_start, shard_id, count(*) AS records,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       max(in_second) AS peak_per_second,
       count(*) / max(in_hour) AS load_share,
       first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) AS top_key_records
FROM counted
GROUP BY 1, 2, 3
