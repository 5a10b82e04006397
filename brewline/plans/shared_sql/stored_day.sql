nullif(r_year, '') AS r_year, nullif(r_month, '') AS r_month, nullif(r_day, '') AS r_day
