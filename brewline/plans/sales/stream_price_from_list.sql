SELECT myuuid, event_time, coffee, num_ordered, price IS NOT NULL AS listed,
       coalesce(price, 0)::DOUBLE AS unit_price,
       if(listed, price * num_ordered, 0)::DOUBLE AS total_amount
FROM web_orders LEFT JOIN (${listed_prices}) USING (coffee)
