-- The messages of a log with the top-level fields of those that are one standard JSON object.
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are sought outside the strings.
WITH checked AS (
    SELECT *, coalesce(
        json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
        false) AS is_object
    FROM (${$arg})
), entries AS (
    SELECT source_partition, log_position, entry.key, arg_max(entry.value, entry.id) AS value
    FROM checked, json_each(CASE WHEN is_object THEN payload END) AS entry
    GROUP BY ALL
)
SELECT * FROM checked LEFT JOIN (
    SELECT source_partition, log_position, map(list(key), list(value)) AS fields
    FROM entries GROUP BY ALL
) USING (source_partition, log_position)
