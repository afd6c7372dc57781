SELECT run_id,
       count(*) AS total_events,
       count(DISTINCT id) FILTER (id <> '') AS unique_requests,
       greatest(max(ts) FILTER (ts > 0) - min(ts) FILTER (ts > 0), 1e-6) AS duration_s,
       count(*) FILTER (outcome IN ('hit', 'miss_ok')) / duration_s AS throughput_ok_per_s
FROM metric_events
GROUP BY run_id
