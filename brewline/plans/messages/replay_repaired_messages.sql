SELECT topic_partition, msg_offset, uuid, event_time, datereceived, product, number, total_amount
FROM (${repaired_shop})
