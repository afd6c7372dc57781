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
)
SELECT run_id, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 60) AS window_end,
       total_events, ok_events, hit_events, miss_ok_events, retry_events, dlq_count,
       ok_events::DOUBLE AS throughput_per_min,
       round(ms[(len(ms) + 1) // 2]::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS latency_p50_ms,
       round(ms[(95 * len(ms) + 99) // 100]::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS latency_p95_ms,
       coalesce((20000 * hit_events + ok_events) // nullif(2 * ok_events, 0), 0) / 1e4 AS hit_rate,
       ((20000 * retry_events + total_events) // (2 * total_events)) / 1e4 AS retry_rate
FROM counted
