SELECT coffee, any_value(unit_price) AS price
FROM price_list
GROUP BY coffee
HAVING count(DISTINCT unit_price) = 1
