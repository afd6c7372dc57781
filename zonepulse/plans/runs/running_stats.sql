WITH events AS MATERIALIZED (
    SELECT *, outcome IN ('hit', 'miss_ok') AS ok, ok AND retried AS revived FROM metric_events WHERE ts > 0
),
ticks AS (
    SELECT DISTINCT run_id, ceil(ceil(ts) / 10) * 10 AS tick FROM events
),
so_far AS (
    SELECT run_id, tick,
           count(*) AS total_events,
           count(*) FILTER (ok) AS ok_total,
           count(*) FILTER (outcome = 'retry') AS retries,
           greatest(max(ts) - min(ts), 1e-6) AS duration_s,
           coalesce(quantile_cont(latencia_ms, 0.5) FILTER (ok AND latencia_ms > 0), 0) AS p50_ms,
           coalesce(quantile_cont(latencia_ms, 0.95) FILTER (ok AND latencia_ms > 0), 0) AS p95_ms,
           count(DISTINCT id) FILTER (id <> '') AS requests,
           count(DISTINCT [id]) FILTER (outcome = 'dlq') AS dead,
           count(DISTINCT [id]) FILTER (outcome = 'retry' OR revived) AS troubled,
           count(DISTINCT [id]) FILTER (outcome = 'dlq' OR revived) - dead AS recovered
    FROM ticks
    JOIN events USING (run_id)
    WHERE ts <= tick
    GROUP BY run_id, tick
)
SELECT run_id, to_timestamp(tick) AS sampled_at, ok_total / duration_s AS throughput_ok_per_s, p50_ms, p95_ms,
       100 * retries / total_events AS retry_rate_pct, 100 * dead / greatest(requests, 1) AS dlq_rate_pct,
       coalesce(100 * recovered / nullif(troubled, 0), 0) AS recovery_rate_pct, ok_total, total_events
FROM so_far
