WITH placed AS (
    SELECT *, 30 * floor(ts / 30) - unnest([0, 30]) AS start_s FROM metric_events WHERE ts > 0
),
counted AS (
    SELECT run_id, start_s, count(*) AS total_events, count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
           count(*) FILTER (outcome = 'hit') AS hit_events, count(*) FILTER (outcome = 'miss_ok') AS miss_ok_events,
           count(*) FILTER (outcome = 'retry') AS retry_events, count(*) FILTER (outcome = 'dlq') AS dlq_count,
           list(latencia_ms ORDER BY latencia_ms) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms IS NOT NULL) AS ms
    FROM placed
    GROUP BY ALL
),
lags AS (
    SELECT run_id, sampled_at, topic,
           CASE WHEN count(poll_error) > 0 OR topic NOT IN ('queries.main', 'queries.retry', 'queries.dlq') THEN 0
                ELSE greatest(sum(coalesce(end_offset, 0) - coalesce(committed_offset, 0)), 0) END AS lag
    FROM offset_snapshots
    GROUP BY run_id, sampled_at, topic
),
polls AS (
    SELECT run_id, sum(lag) AS backlog,
           (epoch_us(sampled_at) - min(epoch_us(sampled_at)) OVER (PARTITION BY run_id)) / 1e6 AS t_rel
    FROM lags
    GROUP BY run_id, sampled_at
),
peaks AS (
    SELECT *, max(backlog) OVER (PARTITION BY run_id) AS peak,
           first(t_rel) OVER (PARTITION BY run_id ORDER BY backlog DESC, t_rel) AS peak_at_s
    FROM polls
),
backlogs AS (
    SELECT run_id, peak::DOUBLE AS backlog_max, avg(backlog) AS backlog_avg,
           coalesce(min(t_rel) FILTER (t_rel >= peak_at_s AND backlog <= greatest(1, peak / 20)), max(t_rel))
               - peak_at_s AS recovery_time_s
    FROM peaks
    GROUP BY run_id, peak, peak_at_s
)
SELECT run_id, scenario, count(*) AS windows,
       max(ok_events)::DOUBLE AS throughput_max_per_min, avg(ok_events) AS throughput_avg_per_min,
       avg(coalesce(ms[(len(ms) + 1) // 2], 0)) AS p50_ms_avg,
       max(coalesce(ms[(95 * len(ms) + 99) // 100], 0)) AS p95_ms_max,
       avg(coalesce(hit_events / nullif(ok_events, 0), 0)) AS hit_rate_avg,
       max(retry_events / total_events) AS retry_rate_max, sum(dlq_count)::BIGINT AS dlq_total,
       backlog_max, backlog_avg, recovery_time_s
FROM counted
LEFT JOIN backlogs USING (run_id)
LEFT JOIN runs USING (run_id)
GROUP BY ALL
