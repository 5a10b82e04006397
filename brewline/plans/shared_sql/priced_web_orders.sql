SELECT *, ${web_total} AS total_amount FROM web_orders
