SELECT uuid, event_time, name, address, tel, aba, bankaccount, creditcardinfo, datereceived,
       ${stored_day}, product, number, total_amount
FROM (${decoded_shop:topic_messages})
WHERE reason IS NULL
