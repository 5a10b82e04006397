WITH received AS (
    SELECT source_partition::BIGINT AS topic_partition, max(event_time) AS event_time,
           date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS arrival_hour_end
    FROM (${decoded_shop:topic_messages})
    WHERE reason IS NULL AND event_time IS NOT NULL
    GROUP BY 1, 3
), marks AS (
    SELECT hour_end, topic_partition, max(event_time) AS mark,
           max(arrival_hour_end) < hour_end AS is_idle
    FROM (SELECT DISTINCT arrival_hour_end AS hour_end FROM received)
    JOIN received ON arrival_hour_end <= hour_end
    GROUP BY 1, 2
)
SELECT hour_end, count(*) AS known_partitions, count(*) FILTER (is_idle) AS idle_partitions,
       first(topic_partition ORDER BY mark, topic_partition) AS slowest_partition,
       min(mark) - INTERVAL 5 SECOND AS slowest_watermark,
       max(mark) - INTERVAL 5 SECOND AS fastest_watermark
FROM marks
GROUP BY 1
