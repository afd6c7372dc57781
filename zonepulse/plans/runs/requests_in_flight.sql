WITH spans AS MATERIALIZED (
    SELECT run_id, id, min(created_at) AS since, min(ts) AS until
    FROM metric_events
    WHERE id <> '' AND outcome IN ('hit', 'miss_ok', 'dlq') AND created_at > 0 AND created_at < ts
    GROUP BY ALL
),
levels AS (
    SELECT *, (
        SELECT count(*) FROM spans AS other
        WHERE other.run_id = spans.run_id AND other.since <= spans.since AND spans.since < other.until
    ) AS in_flight
    FROM spans
)
SELECT run_id, count(*) AS finished_requests, max(in_flight) AS peak_in_flight,
       first(since ORDER BY in_flight DESC, since) - min(since) AS peak_at_s,
       sum(until - since) / (max(until) - min(since)) AS avg_in_flight
FROM levels
GROUP BY run_id
