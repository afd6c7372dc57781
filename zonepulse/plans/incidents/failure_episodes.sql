WITH calls AS (
    SELECT *, lead(ts) OVER in_time AS next_ts, count(*) FILTER (outcome = 'miss_ok') OVER in_time AS successes
    FROM metric_events
    WHERE ts > 0 AND outcome IN ('miss_ok', 'retry', 'dlq')
    WINDOW in_time AS (PARTITION BY run_id ORDER BY ts, seq)
)
SELECT run_id, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts,
       last(next_ts ORDER BY ts, seq) AS restored_ts, count(*) AS failures,
       count(*) FILTER (outcome = 'dlq') AS dlq_events, count(DISTINCT id) FILTER (id <> '') AS failed_requests
FROM calls
WHERE outcome <> 'miss_ok'
GROUP BY run_id, successes
HAVING count(*) >= 10
