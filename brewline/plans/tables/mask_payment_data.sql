WITH all_orders AS (
    SELECT 'shop' AS channel, uuid AS order_id, event_time, product, number AS quantity,
           bankaccount AS account, creditcardinfo AS card
    FROM shop_orders
    UNION ALL
    SELECT 'web', myuuid, event_time, coffee, num_ordered, account,
           regexp_replace(ccnum, '[- ]', '', 'g')
    FROM web_orders
)
SELECT channel, order_id, event_time, product, quantity,
       sha256('demo-secret:' || nullif(account, '')) AS account_token,
       nullif(regexp_extract(card, '\d{8,}(\d{4})', 1), '') AS card_last4
FROM all_orders
