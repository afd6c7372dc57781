WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
),
centred AS (
    SELECT run_id, window_start, metric, observed, median(observed) OVER (PARTITION BY run_id, metric) AS run_median
    FROM current_windows UNPIVOT (observed FOR metric IN (throughput_per_min, latency_p95_ms, retry_rate))
)
SELECT *, median(abs(observed - run_median)) OVER (PARTITION BY run_id, metric) AS run_mad,
       (observed - run_median) / (1.4826 * nullif(run_mad, 0)) AS score
FROM centred
