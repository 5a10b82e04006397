SELECT ${enriched_columns} FROM (${priced_web_orders})
