SELECT ${enriched_columns} FROM (${decoded_web}) WHERE reason IS NULL
