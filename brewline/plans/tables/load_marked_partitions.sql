WITH filed AS (
    SELECT ${stored_day}, product, total_amount, arrived_at FROM shop_orders
), runs(run_no, run_at) AS (
    VALUES (1, TIMESTAMP '2024-12-23 08:00:30'), (2, TIMESTAMP '2025-01-01 00:00:30'),
           (3, TIMESTAMP '2025-01-06'),
           (4, (SELECT greatest(TIMESTAMP '2025-01-06', max(arrived_at)) + INTERVAL 1 HOUR
                FROM filed))
), marked AS (
    SELECT *, count(*) OVER day AS day_orders
    FROM runs JOIN filed ON arrived_at < run_at
    WINDOW day AS (PARTITION BY run_no, r_year, r_month, r_day)
    QUALIFY min(arrived_at) OVER day + INTERVAL 1 HOUR <= run_at
), loaded AS (
    SELECT *, run_no > min(run_no) OVER (PARTITION BY r_year, r_month, r_day) AS reloaded
    FROM marked
    QUALIFY run_no = min(run_no) OVER (PARTITION BY r_year, r_month, r_day, day_orders)
)
SELECT run_no, r_year, r_month, r_day, product, count(*) AS orders,
       sum(total_amount)::BIGINT AS revenue, reloaded
FROM loaded GROUP BY ALL
