WITH starts AS (
    SELECT topic_partition::VARCHAR AS source_partition,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM group_offsets
    WHERE group_id = 'source-group'
    GROUP BY 1
)
SELECT source_partition::BIGINT AS topic_partition, log_position AS msg_offset,
       uuid, event_time, product, number, total_amount
FROM (${decoded_shop:topic_messages}) LEFT JOIN starts USING (source_partition)
WHERE reason IS NULL AND coalesce(log_position >= next_offset, true)
