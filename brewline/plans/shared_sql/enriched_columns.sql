myuuid, event_time, name, address, city, zipcode, country, email, phone, coffee,
coalesce(${menu_price:coffee}, 0)::DOUBLE AS unit_price, total_amount,
account, currency, num_ordered, ccnum, ccexpiry, ccsecurecode, ip, browser,
${event_day}, hour(event_time)::VARCHAR AS r_hour
