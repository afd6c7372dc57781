WITH loads AS (
    SELECT run_id, coalesce(consumer_id, 'unknown') AS consumer_id, count(*) AS events,
           count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
           count(*) FILTER (outcome IN ('retry', 'dlq')) AS failed_events,
           coalesce(sum(latencia_ms) FILTER (latencia_ms > 0), 0) / 1000 AS busy_s
    FROM metric_events
    GROUP BY 1, 2
)
SELECT *, events / sum(events) OVER run AS share, events / avg(events) OVER run AS load_ratio
FROM loads
WINDOW run AS (PARTITION BY run_id)
