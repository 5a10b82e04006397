SELECT *, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS name,
       NOT regexp_matches(name, '^[._]') AS is_data
FROM sink_files
