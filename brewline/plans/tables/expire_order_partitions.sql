WITH days AS (
    SELECT ${stored_day}, product, count(*) AS orders, sum(number)::BIGINT AS cups,
           sum(total_amount)::BIGINT AS revenue
    FROM shop_orders GROUP BY 1, 2, 3, 4
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(r_year || '-' || r_month || '-' || r_day,
                                          '[0-9]{1,4}-[0-9]{1,4}-[0-9]{1,4}')
                   THEN try(make_date(nullif(r_year::INT, 0), r_month::INT, r_day::INT)) END AS day,
           (SELECT max(arrived_at)::DATE FROM shop_orders) AS today
    FROM days
)
SELECT r_year, r_month, r_day, product,
       CASE WHEN day IS NULL THEN 'undated'
            WHEN day < today - 10 THEN 'expired'
            ELSE 'kept' END AS status,
       orders, cups, revenue, if(status = 'expired', 0, orders) AS remaining_orders
FROM dated
