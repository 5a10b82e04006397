SELECT 'shop' AS channel, uuid AS order_id, event_time, name AS customer_name,
       bankaccount AS account, product, number AS quantity, total_amount::DOUBLE AS total_amount,
       event_time::DATE AS event_date, datereceived::DATE AS received_date
FROM shop_orders
UNION ALL
SELECT 'web', myuuid, event_time, name, account, coffee, num_ordered, total_amount,
       event_time::DATE, NULL
FROM (${priced_web_orders})
