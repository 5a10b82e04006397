WITH sent AS (
    SELECT source_table, arrived_at, unnest(map_keys(fields)) AS field_name,
           json_type(unnest(map_values(fields))) AS kind
    FROM (
        (${json_objects:topic_messages})
        UNION ALL (${json_objects:shard_records})
        UNION ALL (${json_objects:web_records})
    )
)
SELECT source_table, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       CASE WHEN source_table = 'web_records'
            THEN field_name IN ('myuuid', 'event_time', 'name', 'address', 'city', 'zipcode',
                                'country', 'email', 'phone', 'coffee', 'account', 'currency',
                                'num_ordered', 'ccnum', 'ccexpiry', 'ccsecurecode', 'ip', 'browser')
            ELSE field_name IN ('uuid', 'event_time', 'name', 'address', 'tel', 'aba',
                                'bankaccount', 'creditcardinfo', 'datereceived', 'r_year',
                                'r_month', 'r_day', 'product', 'number', 'total_amount')
       END AS declared,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sent
GROUP BY 1, 2, 3, 4
