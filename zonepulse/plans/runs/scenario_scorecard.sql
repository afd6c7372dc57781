WITH throughputs AS (
    SELECT run_id,
           count(*) FILTER (outcome IN ('hit', 'miss_ok'))
               / nullif(max(ts) FILTER (ts > 0) - min(ts) FILTER (ts > 0), 0) AS throughput
    FROM metric_events
    GROUP BY run_id
),
between_runs AS (
    SELECT scenario, dist, consumers, count(*) AS run_count,
           avg(throughput) AS throughput_avg, stddev_samp(throughput) AS throughput_sd
    FROM throughputs
    JOIN runs USING (run_id)
    GROUP BY ALL
)
SELECT scenario, dist, consumers, run_count, count(*) AS events, throughput_avg, throughput_sd,
       coalesce(avg((outcome = 'hit')::INTEGER) FILTER (outcome IN ('hit', 'miss_ok')), 0) AS hit_rate,
       count(*) FILTER (outcome = 'retry') / count(*) AS retry_rate,
       coalesce(quantile_cont(latencia_ms, 0.95) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p95_ms
FROM metric_events
JOIN runs USING (run_id)
JOIN between_runs USING (scenario, dist, consumers)
GROUP BY ALL
