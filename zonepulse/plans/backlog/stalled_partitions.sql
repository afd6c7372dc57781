WITH readings AS (
    SELECT run_id, topic, partition_no, sampled_at, end_offset, coalesce(committed_offset, 0) AS committed
    FROM offset_snapshots
    WHERE partition_no IS NOT NULL AND end_offset IS NOT NULL AND poll_error IS NULL
),
islands AS (
    SELECT *, max(sampled_at) OVER (PARTITION BY run_id, topic, partition_no) AS last_reading,
           row_number() OVER (PARTITION BY run_id, topic, partition_no ORDER BY sampled_at)
           - row_number() OVER (
               PARTITION BY run_id, topic, partition_no, committed, end_offset > committed ORDER BY sampled_at
           ) AS island
    FROM readings
)
SELECT run_id, topic, partition_no, min(sampled_at) AS stalled_from, max(sampled_at) AS stalled_until,
       count(*) AS readings, max(end_offset - committed) AS max_waiting,
       bool_or(sampled_at = last_reading) AS still_open
FROM islands
WHERE end_offset > committed
GROUP BY run_id, topic, partition_no, committed, island
HAVING stalled_until >= stalled_from + INTERVAL 10 SECOND
