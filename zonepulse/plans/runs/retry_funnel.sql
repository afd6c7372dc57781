WITH attempts AS (
    SELECT scenario, run_id, id, retry_count + (outcome IN ('hit', 'miss_ok'))::INTEGER AS attempt,
           bool_or(outcome IN ('hit', 'miss_ok')) AS ok, bool_or(outcome = 'dlq') AS dlq
    FROM metric_events
    JOIN runs USING (run_id)
    WHERE id <> '' AND retry_count IS NOT NULL AND outcome IN ('hit', 'miss_ok', 'retry', 'dlq')
    GROUP BY ALL
)
SELECT scenario, attempt, count(*) AS reached, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (NOT ok AND NOT dlq) AS retried, count(*) FILTER (NOT ok AND dlq) AS dead,
       succeeded / reached AS success_rate
FROM attempts
GROUP BY scenario, attempt
