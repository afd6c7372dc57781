WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
),
peaks AS (
    SELECT *, max(lag_total) OVER (PARTITION BY run_id) AS peak_total,
           first(t_rel) OVER (PARTITION BY run_id ORDER BY lag_total DESC, t_rel) AS peak_at_s,
           first(t_rel) OVER (PARTITION BY run_id ORDER BY lag_main DESC, t_rel) AS main_peak_at_s
    FROM backlog_samples
),
backlogs AS (
    SELECT run_id, peak_total, peak_at_s, max(lag_main) AS peak_main, avg(lag_total) AS backlog_avg,
           min(t_rel) FILTER (t_rel >= peak_at_s AND lag_total <= greatest(1, peak_total / 20)) AS recovered_at,
           min(t_rel) FILTER (t_rel >= main_peak_at_s AND lag_main = 0) AS drained_at,
           coalesce(recovered_at, max(t_rel)) - peak_at_s AS recovery_time_s,
           coalesce(drained_at, max(t_rel)) - main_peak_at_s AS drain_time_main_s
    FROM peaks
    GROUP BY run_id, peak_total, peak_at_s, main_peak_at_s
),
summaries AS (
    SELECT run_id, count(window_start) AS windows,
           max(coalesce(throughput_per_min, 0)) AS throughput_max_per_min,
           avg(coalesce(throughput_per_min, 0)) AS throughput_avg_per_min,
           avg(coalesce(latency_p50_ms, 0)) AS p50_ms_avg, max(coalesce(latency_p95_ms, 0)) AS p95_ms_max,
           avg(coalesce(hit_rate, 0)) AS hit_rate_avg, max(coalesce(retry_rate, 0)) AS retry_rate_max,
           sum(coalesce(dlq_count, 0))::BIGINT AS dlq_total,
           peak_total::DOUBLE AS backlog_max, backlog_avg, recovery_time_s, drain_time_main_s
    FROM current_windows
    FULL JOIN backlogs USING (run_id)
    GROUP BY ALL
),
latest AS (
    SELECT * FROM summaries
    JOIN runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT scenario, (row_number() OVER (ORDER BY scenario))::INTEGER AS row_no, run_id, windows,
       round(throughput_max_per_min, 2) AS throughput_max_per_min,
       round(throughput_avg_per_min, 2) AS throughput_avg_per_min,
       round(p50_ms_avg, 2) AS p50_ms_avg, round(p95_ms_max, 2) AS p95_ms_max,
       round(hit_rate_avg, 4) AS hit_rate_avg, round(retry_rate_max, 4) AS retry_rate_max, dlq_total,
       backlog_max, round(backlog_avg, 1) AS backlog_avg,
       round(recovery_time_s, 2) AS recovery_time_s, round(drain_time_main_s, 2) AS drain_time_main_s
FROM latest
