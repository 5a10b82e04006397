-- The shop job as Spark SQL, for the sql-job command: every order by day, and minute statistics.

CREATE TEMPORARY VIEW sales USING orders;

CREATE TEMPORARY VIEW sales_by_minute USING orders OPTIONS (delay '5 seconds', window '1 minute');

CREATE TABLE orders (
    uuid string, event_time timestamp, name string, address string, tel string, aba string,
    bankaccount string, creditcardinfo string, datereceived timestamp,
    r_year string, r_month string, r_day string, product string, number int, total_amount int
) USING parquet PARTITIONED BY (r_year, r_month, r_day) OPTIONS (marker_delay '1 hour');

CREATE TABLE stats (
    window_start timestamp, window_end timestamp, product string, min_total_amount double,
    max_total_amount double, sum_total_amount double, stddev_total_amount double
) USING parquet PARTITIONED BY (product) OPTIONS (marker_delay '1 hour');

INSERT INTO orders SELECT * FROM sales;

-- A folder name cannot tell an empty product from a missing one, so the two form one group.
INSERT INTO stats
SELECT window_start, window_end, named, min(total_amount), max(total_amount), sum(total_amount),
       if(min(total_amount) = max(total_amount), 0, stddev_pop(total_amount))
FROM (SELECT *, nullif(product, '') AS named FROM sales_by_minute)
GROUP BY window_start, window_end, window_time, named;
