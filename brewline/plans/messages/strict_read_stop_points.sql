WITH received AS (
    SELECT *, min(log_position) FILTER (reason IS NOT NULL)
                  OVER (PARTITION BY source_partition) AS stop_offset
    FROM (${decoded_shop:topic_messages})
)
SELECT source_partition::BIGINT AS topic_partition, stop_offset,
       max(arrived_at) FILTER (log_position = stop_offset) AS stop_arrived_at,
       count(*) FILTER (stop_offset IS NULL OR log_position < stop_offset) AS orders_before,
       count(*) FILTER (log_position >= stop_offset) AS messages_blocked,
       count(reason) AS unreadable_messages
FROM received
GROUP BY 1, 2
