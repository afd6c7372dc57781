WITH placed AS (
    SELECT outcome, latencia_ms, coalesce(zone_id, 'unknown') AS zone_id, 300 * floor(ts / 300) AS start_s
    FROM metric_events
    LEFT JOIN zones ON zone_id = zona
    WHERE ts > 0
),
counted AS (
    SELECT zone_id, start_s, count(*) AS total_events, count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
           count(*) FILTER (outcome = 'hit') AS hit_events, count(*) FILTER (outcome = 'miss_ok') AS miss_ok_events,
           count(*) FILTER (outcome = 'retry') AS retry_events, count(*) FILTER (outcome = 'dlq') AS dlq_count,
           list(latencia_ms ORDER BY latencia_ms) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms IS NOT NULL) AS ms
    FROM placed
    GROUP BY ALL
)
SELECT zone_id, to_timestamp(start_s) AS window_start, total_events, ok_events, dlq_count,
       ok_events / 5 AS throughput_per_min, coalesce(hit_events / nullif(ok_events, 0), 0) AS hit_rate,
       retry_events / total_events AS retry_rate,
       ms[(len(ms) + 1) // 2] AS latency_p50_ms, ms[(95 * len(ms) + 99) // 100] AS latency_p95_ms
FROM counted
