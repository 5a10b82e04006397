SELECT ${window:minute}, regexp_replace(ccnum, '\D', '', 'g') AS card,
       count(DISTINCT myuuid) AS orders, count(DISTINCT account) AS accounts
FROM web_orders
WHERE myuuid IS NOT NULL AND length(card) = 16 AND window_end <= ${watermark:web_orders}
GROUP BY 1, 2, 3
HAVING orders >= 5
