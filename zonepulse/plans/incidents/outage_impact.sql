WITH phased AS (
    SELECT *, bool_or(outcome IN ('hit', 'miss_ok')) OVER (PARTITION BY run_id, id) AS answered,
           CASE WHEN ts < epoch_us(started_at) / 1e6 + down_at_s THEN 'before'
                WHEN ts < epoch_us(started_at) / 1e6 + down_at_s + down_duration_s THEN 'during'
                ELSE 'after' END AS phase
    FROM metric_events
    JOIN runs USING (run_id)
    WHERE down_at_s >= 0 AND down_duration_s > 0 AND ts > 0
)
SELECT run_id, phase, count(*) AS events,
       count(*) FILTER (outcome = 'hit') AS hit_events, count(*) FILTER (outcome = 'miss_ok') AS miss_ok_events,
       count(*) FILTER (outcome = 'retry') AS retry_events, count(*) FILTER (outcome = 'dlq') AS dlq_events,
       count(DISTINCT id) FILTER (id <> '' AND outcome IN ('retry', 'dlq')) AS failed_requests,
       count(DISTINCT id) FILTER (id <> '' AND outcome IN ('retry', 'dlq') AND answered) AS saved_requests,
       coalesce(quantile_cont(latencia_ms, 0.95) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p95_ms
FROM phased
GROUP BY ALL
