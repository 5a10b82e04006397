WITH days AS (
    SELECT event_time::DATE AS event_date, country, coffee, count(*) AS orders,
           count(DISTINCT account) AS accounts, sum(num_ordered)::BIGINT AS cups,
           sum(total_amount) AS revenue
    FROM (${priced_web_orders})
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT days.*, previous.revenue AS previous_day_revenue
FROM days LEFT JOIN days AS previous
  ON previous.event_date = days.event_date - 1
 AND previous.country IS NOT DISTINCT FROM days.country
 AND previous.coffee IS NOT DISTINCT FROM days.coffee
