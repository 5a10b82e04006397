-- The messages of a log of shop orders with their fields and, if unreadable, the reason.
SELECT source_table, source_partition, log_position, arrived_at, payload, fields,
       fields['uuid'] ->> '$' AS uuid,
       date_trunc('millisecond', ${time_field:event_time}) AS event_time,
       fields['name'] ->> '$' AS name, fields['address'] ->> '$' AS address,
       fields['tel'] ->> '$' AS tel, fields['aba'] ->> '$' AS aba,
       fields['bankaccount'] ->> '$' AS bankaccount,
       fields['creditcardinfo'] ->> '$' AS creditcardinfo,
       ${time_field:datereceived} AS datereceived,
       fields['r_year'] ->> '$' AS r_year, fields['r_month'] ->> '$' AS r_month,
       fields['r_day'] ->> '$' AS r_day, fields['product'] ->> '$' AS product,
       ${int_field:number} AS number,
       ${int_field:total_amount} AS total_amount,
       CASE WHEN event_time IS NULL AND json_type(fields['event_time']) <> 'NULL' THEN 'event_time'
            WHEN datereceived IS NULL AND json_type(fields['datereceived']) <> 'NULL'
            THEN 'datereceived'
            WHEN number IS NULL AND json_type(fields['number']) <> 'NULL' THEN 'number'
            WHEN total_amount IS NULL AND json_type(fields['total_amount']) <> 'NULL'
            THEN 'total_amount' END AS bad_field,
       ${reason} AS reason
FROM (${json_objects:$arg})
