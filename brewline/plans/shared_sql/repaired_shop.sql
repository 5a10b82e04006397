-- The topic messages that become readable once ISO-style times and quoted numbers are mended.
WITH mended AS (
    SELECT source_partition, log_position, uuid, product, MAP {
        'event_time': ${mended_time:event_time},
        'datereceived': ${mended_time:datereceived},
        'number': ${mended_number:number},
        'total_amount': ${mended_number:total_amount}
    } AS fields
    FROM (${decoded_shop:topic_messages})
    WHERE reason = 'bad_field'
)
SELECT source_partition::BIGINT AS topic_partition, log_position AS msg_offset, uuid,
       date_trunc('millisecond', ${time_field:event_time}) AS event_time,
       ${time_field:datereceived} AS datereceived, product,
       ${int_field:number} AS number, ${int_field:total_amount} AS total_amount
FROM mended
WHERE (event_time IS NULL) = ((fields['event_time'] ->> '$') IS NULL)
  AND (datereceived IS NULL) = ((fields['datereceived'] ->> '$') IS NULL)
  AND (number IS NULL) = ((fields['number'] ->> '$') IS NULL)
  AND (total_amount IS NULL) = ((fields['total_amount'] ->> '$') IS NULL)
