WITH wanted AS (
    SELECT *, unnest(['queries.main', 'queries.retry', 'queries.dlq']) AS topic
    FROM (SELECT DISTINCT run_id, sampled_at FROM offset_snapshots)
),
summed AS (
    SELECT run_id, sampled_at, topic, coalesce(sum(end_offset), 0)::BIGINT AS written,
           coalesce(sum(committed_offset), 0)::BIGINT AS consumed, count(partition_no) AS partitions,
           min(poll_error) AS poll_error
    FROM wanted
    LEFT JOIN offset_snapshots USING (run_id, sampled_at, topic)
    GROUP BY ALL
)
SELECT run_id, sampled_at, topic,
       CASE WHEN poll_error IS NULL THEN written END AS end_offsets,
       CASE WHEN poll_error IS NULL THEN consumed END AS committed,
       CASE WHEN poll_error IS NULL THEN greatest(written - consumed, 0) END AS consumer_lag,
       CASE WHEN poll_error IS NULL THEN partitions END AS partition_count,
       poll_error
FROM summed
