WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(ccexpiry, '(0[1-9]|1[0-2])/\d{4}')
                   THEN ccexpiry[4:7] || ccexpiry[1:2] END AS last_month
    FROM web_orders
)
SELECT myuuid, event_time, arrived_at, coffee, num_ordered, concat_ws(',',
    if(myuuid <> '', NULL, 'id'),
    if(event_time IS NOT NULL, NULL, 'time'),
    if(coffee IN ('pour', 'latte', 'mocha'), NULL, 'coffee'),
    if(num_ordered BETWEEN 1 AND 10, NULL, 'quantity'),
    if(regexp_full_match(ccnum, '\d{4}-\d{4}-\d{4}-\d{4}'), NULL, 'card'),
    if(last_month IS NOT NULL, NULL, 'expiry'),
    if(last_month < strftime(event_time, '%Y%m'), 'expired', NULL),
    if(regexp_full_match(ccsecurecode, '\d{3}'), NULL, 'code')
) AS reasons
FROM dated
WHERE reasons <> ''
