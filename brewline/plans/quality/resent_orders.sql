WITH versions AS (
    SELECT 'shop' AS channel, uuid AS order_id, * EXCLUDE (arrived_at), count(*) AS copies,
           min(arrived_at) AS earliest, max(arrived_at) AS latest
    FROM shop_orders GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'web' AS channel, myuuid AS order_id, * EXCLUDE (arrived_at), count(*) AS copies,
           min(arrived_at) AS earliest, max(arrived_at) AS latest
    FROM web_orders GROUP BY ALL
)
SELECT channel, order_id, sum(copies)::BIGINT AS times_received, count(*) AS versions,
       min(earliest) AS first_arrived_at, max(latest) AS last_arrived_at
FROM versions
WHERE order_id IS NOT NULL
GROUP BY 1, 2
HAVING times_received >= 2
