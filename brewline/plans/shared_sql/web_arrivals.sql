-- Priced web orders with the greatest event time among those that arrived before them.
SELECT *, ${window:minute}, max(event_time) OVER (
    ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
) AS newest_before
FROM (${priced_web_orders})
WHERE event_time IS NOT NULL
