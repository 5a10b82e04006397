WITH received AS (SELECT * FROM (${decoded_shop:topic_messages}) WHERE reason IS NULL)
${job_stats:product}
