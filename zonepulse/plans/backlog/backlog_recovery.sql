WITH peaks AS (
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
)
SELECT run_id, peak_total, peak_at_s, recovered_at IS NOT NULL AS recovered,
       round(recovery_time_s, 2) AS recovery_time_s, peak_main, drained_at IS NOT NULL AS drained,
       round(drain_time_main_s, 2) AS drain_time_main_s
FROM backlogs
