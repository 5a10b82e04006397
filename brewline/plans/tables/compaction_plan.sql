WITH small AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY folder ORDER BY modified_at, path) AS bytes_so_far
    FROM (${named_files})
    WHERE is_data AND size_bytes BETWEEN 1 AND 33554431
)
SELECT folder, ((bytes_so_far - size_bytes) // 134217728)::BIGINT AS batch_no,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       first(path ORDER BY modified_at, path) AS first_path,
       last(path ORDER BY modified_at, path) AS last_path
FROM small
GROUP BY 1, 2
HAVING file_count >= 2
