WITH figures AS (
    SELECT run_id,
           count(*) AS total_events,
           count(DISTINCT id) FILTER (id <> '') AS unique_requests,
           greatest(max(ts) FILTER (ts > 0) - min(ts) FILTER (ts > 0), 1e-6) AS duration_s,
           count(*) FILTER (outcome IN ('hit', 'miss_ok')) / duration_s AS throughput_ok_per_s,
           coalesce(quantile_cont(latencia_ms, 0.5) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p50_ms,
           coalesce(quantile_cont(latencia_ms, 0.95) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p95_ms,
           100 * count(*) FILTER (outcome = 'retry') / count(*) AS retry_rate_pct,
           count(DISTINCT [id]) FILTER (outcome = 'dlq') AS dlq_count,
           100 * dlq_count / greatest(count(DISTINCT id) FILTER (id <> ''), 1) AS dlq_rate_pct,
           count(DISTINCT [id]) FILTER (outcome = 'retry' OR (outcome IN ('hit', 'miss_ok') AND retried)) AS troubled_count,
           count(DISTINCT [id]) FILTER (outcome = 'dlq' OR (outcome IN ('hit', 'miss_ok') AND retried))
               - count(DISTINCT [id]) FILTER (outcome = 'dlq') AS recovered_count,
           coalesce(100 * recovered_count / nullif(troubled_count, 0), 0) AS recovery_rate_pct
    FROM metric_events
    GROUP BY run_id
)
SELECT run_id, coalesce(total_events, 0) AS total_events, unique_requests, duration_s, throughput_ok_per_s,
       p50_ms, p95_ms, retry_rate_pct, dlq_rate_pct, recovery_rate_pct, recovered_count, dlq_count
FROM figures
FULL JOIN runs USING (run_id)
