SELECT source_partition, count(*) AS logged, count(*) - count(reason) AS stored,
       count(reason) AS quarantined,
       0::BIGINT AS lost, 0::BIGINT AS repeated, 0::BIGINT AS not_in_log
FROM (${decoded_shop:topic_messages})
GROUP BY 1
