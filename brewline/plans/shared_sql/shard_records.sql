SELECT 'shard_records' AS source_table, shard_id AS source_partition, seq_no AS log_position,
       arrived_at, payload
FROM shard_records
