-- The web records with their fields, their total and, if unreadable, the reason.
SELECT source_table, source_partition, log_position, arrived_at, payload,
       fields['myuuid'] ->> '$' AS myuuid,
       date_trunc('millisecond', ${time_field:event_time}) AS event_time,
       fields['name'] ->> '$' AS name, fields['address'] ->> '$' AS address,
       fields['city'] ->> '$' AS city, fields['zipcode'] ->> '$' AS zipcode,
       fields['country'] ->> '$' AS country, fields['email'] ->> '$' AS email,
       fields['phone'] ->> '$' AS phone, fields['coffee'] ->> '$' AS coffee,
       fields['account'] ->> '$' AS account, fields['currency'] ->> '$' AS currency,
       ${int_field:num_ordered} AS num_ordered,
       fields['ccnum'] ->> '$' AS ccnum, fields['ccexpiry'] ->> '$' AS ccexpiry,
       fields['ccsecurecode'] ->> '$' AS ccsecurecode, fields['ip'] ->> '$' AS ip,
       fields['browser'] ->> '$' AS browser,
       ${web_total} AS total_amount,
       CASE WHEN event_time IS NULL AND json_type(fields['event_time']) <> 'NULL' THEN 'event_time'
            WHEN num_ordered IS NULL AND json_type(fields['num_ordered']) <> 'NULL'
            THEN 'num_ordered' END AS bad_field,
       ${reason} AS reason
FROM (${json_objects:web_records})
