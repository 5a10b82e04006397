WITH commits AS (
    SELECT group_id, topic_partition, committed_at, max(next_offset) AS next_offset
    FROM group_offsets
    GROUP BY 1, 2, 3
), ends AS (
    SELECT DISTINCT topic_partition, arrived_at,
           max(msg_offset) OVER (PARTITION BY topic_partition ORDER BY arrived_at) + 1 AS end_offset
    FROM topic_messages
)
SELECT commits.*, end_offset,
       CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (
           PARTITION BY group_id, commits.topic_partition ORDER BY committed_at), false) AS rewound
FROM commits ASOF LEFT JOIN ends
  ON commits.topic_partition = ends.topic_partition AND committed_at >= arrived_at
