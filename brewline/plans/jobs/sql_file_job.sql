WITH messages AS (
    SELECT *, arrived_at >= TIMESTAMP '2025-01-01 00:00:30' AS is_second
    FROM (${decoded_shop:topic_messages})
), clocks AS (
    SELECT max(event_time) FILTER (reason IS NULL AND NOT is_second)
               - INTERVAL 5 SECOND AS first_mark,
           max(event_time) FILTER (reason IS NULL) - INTERVAL 5 SECOND AS last_mark,
           max(arrived_at) FILTER (NOT is_second) + INTERVAL 1 HOUR
               <= max(arrived_at) AS first_is_due
    FROM messages
), received AS (
    SELECT *, ${window:minute}, coalesce(window_end <= first_mark, false) AS closed_first
    FROM messages, clocks WHERE reason IS NULL
)
SELECT 'orders' AS sink_name, ${stored_day}, NULL::VARCHAR AS product, count(*) AS stored_rows,
       sum(total_amount)::DOUBLE AS revenue, bool_or(NOT is_second AND first_is_due) AS has_marker
FROM received GROUP BY 2, 3, 4
UNION ALL
SELECT 'stats', NULL, NULL, NULL, nullif(product, ''), count(DISTINCT window_start),
       sum(total_amount)::DOUBLE, bool_or(closed_first AND first_is_due)
FROM received WHERE window_end <= last_mark AND NOT (is_second AND closed_first) GROUP BY 5
