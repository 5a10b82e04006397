SELECT source_table, source_partition, log_position, arrived_at, reason, bad_field, payload
FROM (
    (${decoded_shop:topic_messages})
    UNION ALL BY NAME (${decoded_shop:shard_records})
    UNION ALL BY NAME (${decoded_web})
)
WHERE reason IS NOT NULL
