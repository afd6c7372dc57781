WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
)
SELECT coalesce(scenario, 'unknown') AS scenario, bucket_s,
       to_timestamp(bucket_s * floor(epoch(window_end) / bucket_s)) AS bucket_start, count(*) AS windows,
       max(throughput_per_min) AS throughput_max, avg(latency_p50_ms) AS p50_ms_avg, avg(latency_p95_ms) AS p95_ms_avg,
       avg(hit_rate) AS hit_rate_avg, avg(retry_rate) AS retry_rate_avg,
       max(ok_events) AS ok_max, max(retry_events) AS retry_max, max(dlq_count) AS dlq_max
FROM (SELECT *, unnest([60, 600, 3600]) AS bucket_s FROM current_windows)
LEFT JOIN runs USING (run_id)
GROUP BY 1, 2, 3
