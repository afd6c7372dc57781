WITH labelled AS (
    SELECT run_id, id, outcome, latencia_ms, coalesce(scenario, 'unknown') AS s,
           CASE WHEN tipo IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') THEN tipo ELSE 'unknown' END AS t,
           coalesce(zone_id, 'unknown') AS z
    FROM metric_events
    LEFT JOIN runs USING (run_id)
    LEFT JOIN zones ON zone_id = zona
)
SELECT grouping(s, t, z)::INTEGER AS level_no,
       coalesce(s, '*') AS scenario, coalesce(t, '*') AS query_type, coalesce(z, '*') AS zone_id,
       count(*) AS events, count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
       count(*) FILTER (outcome = 'retry') AS retry_events, count(*) FILTER (outcome = 'dlq') AS dlq_events,
       count(DISTINCT (run_id, id)) FILTER (id <> '') AS unique_requests,
       avg(latencia_ms) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0) AS avg_ok_ms
FROM labelled
GROUP BY CUBE (s, t, z)
HAVING count(*) > 0
