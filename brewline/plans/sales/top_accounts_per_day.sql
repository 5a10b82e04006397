WITH accounts AS (
    SELECT event_time::DATE AS event_date, account, count(*) AS orders,
           sum(coalesce(total_amount, 0)) AS revenue,
           sum(revenue) OVER (PARTITION BY event_date) AS day_revenue
    FROM (${priced_web_orders})
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, account))::INT AS place,
       account, orders, revenue, revenue / nullif(day_revenue, 0) AS revenue_share
FROM accounts
WHERE account IS NOT NULL
QUALIFY place <= 10
