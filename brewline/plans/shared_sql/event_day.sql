year(event_time)::VARCHAR AS r_year, month(event_time)::VARCHAR AS r_month,
day(event_time)::VARCHAR AS r_day
