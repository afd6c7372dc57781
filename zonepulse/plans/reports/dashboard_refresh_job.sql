WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
),
shown AS (
    SELECT * FROM current_windows QUALIFY window_end >= max(window_end) OVER (PARTITION BY run_id) - INTERVAL 30 MINUTE
)
SELECT run_id, to_timestamp(60 * floor(epoch(window_end) / 60)) AS bucket_start,
       max(throughput_per_min) AS throughput_max, avg(latency_p50_ms) AS p50_ms_avg, avg(latency_p95_ms) AS p95_ms_avg,
       avg(hit_rate) AS hit_rate_avg, avg(retry_rate) AS retry_rate_avg,
       max(ok_events) AS ok_max, max(retry_events) AS retry_max, max(dlq_count) AS dlq_max
FROM shown
GROUP BY ALL
