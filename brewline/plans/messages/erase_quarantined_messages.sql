WITH quarantined AS (
    SELECT * FROM (${decoded_web}) WHERE reason IS NOT NULL
), found AS (
    SELECT payload, unnest(
        regexp_extract_all(payload, '"email"\s*:\s*"(([^"\\]|\\.)*)', 1)
        || regexp_extract_all(payload, '''email''\s*:\s*''([^'']*)', 1)
    ) AS raw
    FROM quarantined
), mentions AS (
    SELECT payload, coalesce(try_cast('"' || raw || '"' AS JSON) ->> '$', raw) AS email FROM found
), erased AS (
    SELECT payload FROM mentions
    WHERE nullif(${normal_email}, '') IN (SELECT ${normal_email} FROM erasure_requests)
)
SELECT source_table, source_partition, log_position, arrived_at, reason, bad_field,
       if(payload IN (FROM erased), NULL, payload) AS payload
FROM quarantined
