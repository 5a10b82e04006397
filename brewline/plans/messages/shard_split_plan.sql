WITH hashed AS (
    SELECT 'shard_records' AS source_table, left(md5(partition_key), 4) AS digits FROM shard_records
    UNION ALL
    SELECT 'web_records', left(md5(partition_key), 4) FROM web_records
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY source_table ORDER BY digits) - 1 AS earlier,
           count(*) OVER (PARTITION BY source_table) AS total,
           count(*) OVER (PARTITION BY source_table, digits) AS in_slice
    FROM hashed
)
SELECT source_table, (earlier * 16 // total)::INT AS shard_no,
       if(min(earlier) = 0, '0000', min(digits)) AS first_hash, count(*) AS records,
       count(*) / max(total) AS load_share, max(in_slice) / max(total) AS hottest_slice_share
FROM ranked
GROUP BY 1, 2
