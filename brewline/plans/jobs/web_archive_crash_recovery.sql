SELECT ${event_day}, hour(event_time)::VARCHAR AS r_hour, count(*) AS orders,
       count(DISTINCT myuuid) AS distinct_ids, sum(total_amount) AS revenue
FROM (${decoded_web})
WHERE reason IS NULL
GROUP BY ALL
