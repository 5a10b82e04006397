SELECT myuuid, event_time, coffee, num_ordered, total_amount,
       min(arrived_at) OVER (PARTITION BY myuuid) AS first_arrived_at,
       arrived_at AS last_arrived_at, count(*) OVER (PARTITION BY myuuid) AS times_received
FROM (${priced_web_orders})
WHERE myuuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY myuuid
    ORDER BY arrived_at DESC, event_time DESC NULLS LAST, coffee DESC NULLS LAST,
             num_ordered DESC NULLS LAST
) = 1
