SELECT uuid, event_time, name, address, tel, aba, bankaccount, creditcardinfo, datereceived,
       ${stored_day}, product, number, total_amount
FROM (${decoded_shop:shard_records})
WHERE reason IS NULL AND arrived_at >= TIMESTAMP '2024-12-23 08:00:30'
