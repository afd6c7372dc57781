WITH readings AS (
    SELECT run_id, topic, partition_no, sampled_at, end_offset, coalesce(committed_offset, 0) AS committed
    FROM offset_snapshots
    WHERE partition_no IS NOT NULL AND end_offset IS NOT NULL AND poll_error IS NULL
),
steps AS (
    SELECT run_id, topic, sampled_at, greatest(end_offset - lag(end_offset) OVER in_time, 0) AS written,
           greatest(committed - lag(committed) OVER in_time, 0) AS taken,
           (epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER in_time)) / 1e6 AS elapsed_s
    FROM readings
    WINDOW in_time AS (PARTITION BY run_id, topic, partition_no ORDER BY sampled_at)
)
SELECT run_id, topic, sampled_at, sum(written)::BIGINT AS produced, sum(taken)::BIGINT AS consumed,
       sum(written / elapsed_s) AS produced_per_s, sum(taken / elapsed_s) AS consumed_per_s
FROM steps
WHERE elapsed_s IS NOT NULL
GROUP BY ALL
