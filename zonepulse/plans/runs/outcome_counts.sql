SELECT run_id, coalesce(outcome, 'unknown') AS outcome, count(*) AS events
FROM metric_events
GROUP BY 1, 2
