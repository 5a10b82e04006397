WITH judged AS (
    SELECT *, coalesce(
        nullif(${normal_email}, '') IN (SELECT ${normal_email} FROM erasure_requests), false
    ) AS erased
    FROM web_orders
)
SELECT myuuid, event_time, if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
       if(erased, NULL, account) AS account, if(erased, NULL, ccnum) AS ccnum,
       country, coffee, num_ordered, erased
FROM judged
