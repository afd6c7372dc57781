WITH lags AS (
    SELECT run_id, sampled_at, topic,
           CASE WHEN count(poll_error) > 0 THEN 0
                ELSE greatest(sum(coalesce(end_offset, 0) - coalesce(committed_offset, 0)), 0) END AS lag
    FROM offset_snapshots
    GROUP BY ALL
),
polls AS MATERIALIZED (
    SELECT run_id, sampled_at,
           (epoch_us(sampled_at) - min(epoch_us(sampled_at)) OVER (PARTITION BY run_id)) / 1e6 AS t_rel,
           coalesce(sum(lag) FILTER (topic = 'queries.main'), 0)::BIGINT AS lag_main,
           coalesce(sum(lag) FILTER (topic = 'queries.retry'), 0)::BIGINT AS lag_retry,
           coalesce(sum(lag) FILTER (topic = 'queries.dlq'), 0)::BIGINT AS lag_dlq,
           lag_main + lag_retry + lag_dlq AS lag_total
    FROM lags
    GROUP BY run_id, sampled_at
),
so_far AS (
    SELECT run_id, sampled_at,
           count(*) AS total_events,
           count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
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
    FROM polls
    JOIN metric_events USING (run_id)
    WHERE ts > 0 AND ts <= epoch_us(sampled_at) / 1e6
    GROUP BY run_id, sampled_at
)
SELECT polls.*, coalesce(throughput_ok_per_s, 0) AS throughput_ok_per_s,
       coalesce(p50_ms, 0) AS p50_ms, coalesce(p95_ms, 0) AS p95_ms, coalesce(retry_rate_pct, 0) AS retry_rate_pct,
       coalesce(dlq_rate_pct, 0) AS dlq_rate_pct, coalesce(recovery_rate_pct, 0) AS recovery_rate_pct,
       coalesce(ok_events, 0) AS ok_total, coalesce(total_events, 0) AS total_events
FROM polls
LEFT JOIN so_far USING (run_id, sampled_at)
