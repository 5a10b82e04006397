SELECT uuid, event_time, datereceived, product, number, total_amount,
       trunc(${menu_price:product} * number)::BIGINT AS expected_total,
       expected_total IS NOT NULL AND total_amount IS DISTINCT FROM expected_total AS wrong_total,
       datereceived IS NOT NULL AND (
           r_year IS DISTINCT FROM year(datereceived)::VARCHAR
           OR r_month IS DISTINCT FROM month(datereceived)::VARCHAR
           OR r_day IS DISTINCT FROM day(datereceived)::VARCHAR) AS wrong_partition,
       coalesce(event_time::DATE - datereceived::DATE NOT BETWEEN 0 AND 5, false) AS wrong_received
FROM shop_orders
WHERE wrong_total OR wrong_partition OR wrong_received
