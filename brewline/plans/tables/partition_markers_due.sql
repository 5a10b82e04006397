WITH folders AS (
    SELECT folder, count(*) FILTER (is_data) AS data_files,
           min(modified_at) FILTER (is_data) AS created_at,
           max(modified_at) FILTER (is_data) AS last_write,
           max(modified_at) FILTER (name = '_SUCCESS') AS marked_at
    FROM (${named_files})
    GROUP BY 1
)
SELECT *, CASE WHEN marked_at >= last_write THEN 'marked'
               WHEN marked_at < last_write THEN 'stale'
               WHEN created_at <= (SELECT max(modified_at) FROM sink_files) - INTERVAL 1 HOUR
               THEN 'due' ELSE 'waiting' END AS status
FROM folders
WHERE data_files > 0
