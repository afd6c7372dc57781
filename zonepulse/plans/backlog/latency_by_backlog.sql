WITH polls AS (
    SELECT run_id, epoch_us(sampled_at) / 1e6 AS polled_s,
           greatest(sum(coalesce(end_offset, 0) - coalesce(committed_offset, 0)), 0) AS backlog
    FROM offset_snapshots
    WHERE topic = 'queries.main'
    GROUP BY run_id, sampled_at
    HAVING count(poll_error) = 0
),
answered AS (
    SELECT run_id, scenario, created_at, ts - created_at AS seconds
    FROM metric_events
    JOIN runs USING (run_id)
    WHERE outcome IN ('hit', 'miss_ok') AND created_at > 0 AND created_at <= ts
)
SELECT scenario,
       CASE WHEN backlog IS NULL THEN 'unknown' WHEN backlog = 0 THEN '0' WHEN backlog < 10 THEN '1-9'
            WHEN backlog < 100 THEN '10-99' ELSE '100+' END AS backlog_band,
       count(*) AS events, avg(seconds) AS avg_s, quantile_cont(seconds, 0.95) AS p95_s
FROM answered
ASOF LEFT JOIN polls ON polls.run_id = answered.run_id AND created_at >= polled_s
GROUP BY ALL
