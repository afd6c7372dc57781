SELECT run_id, coalesce(tipo, 'unknown') AS query_type, count(*) AS total,
       count(*) FILTER (outcome = 'hit') AS hit, count(*) FILTER (outcome = 'miss_ok') AS miss_ok,
       count(*) FILTER (outcome = 'retry') AS retry, count(*) FILTER (outcome = 'dlq') AS dlq,
       coalesce(quantile_cont(latencia_ms, 0.5) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p50_ms,
       coalesce(quantile_cont(latencia_ms, 0.95) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p95_ms
FROM metric_events
GROUP BY ALL
