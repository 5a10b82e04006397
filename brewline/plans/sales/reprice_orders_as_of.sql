WITH history AS (
    SELECT * FROM price_changes
    WHERE coffee IS NOT NULL AND valid_from IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY coffee, valid_from)
)
SELECT myuuid, event_time, web_orders.coffee, num_ordered, change_id,
       coalesce(history.unit_price, 0)::DOUBLE AS unit_price,
       if(change_id IS NULL, 0, history.unit_price * num_ordered)::DOUBLE AS total_amount
FROM web_orders ASOF LEFT JOIN history
  ON web_orders.coffee = history.coffee AND event_time >= valid_from
