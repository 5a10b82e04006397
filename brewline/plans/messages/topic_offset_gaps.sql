SELECT topic_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_offsets,
       lag(arrived_at) OVER in_order AS arrived_before, arrived_at AS arrived_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
