SELECT r_year, r_month, r_day,
       try(make_date(r_year::INTEGER, r_month::INTEGER, r_day::INTEGER)) AS received_date, product,
       count(*) AS orders, sum(number)::BIGINT AS cups, sum(total_amount)::BIGINT AS revenue
FROM shop_orders
WHERE regexp_full_match(r_year || '/' || r_month || '/' || r_day, '\d{1,4}/\d{1,4}/\d{1,4}')
  AND received_date BETWEEN DATE '2024-12-28' AND DATE '2025-01-03'
GROUP BY 1, 2, 3, 4, 5
