-- Rows in one delivery per arrival date, with whether their minute had closed before it.
SELECT *, coalesce(
    date_trunc('minute', event_time) + INTERVAL 65 SECOND <= max(event_time) OVER (
        ORDER BY arrived_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    false) AS is_late
FROM $arg
