SELECT 'topic_messages' AS source_table, topic_partition::VARCHAR AS source_partition,
       msg_offset AS log_position, arrived_at, payload
FROM topic_messages
