WITH letters AS (
    SELECT *,
           coalesce(
               query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
               AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
               AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false) AS is_valid
    FROM requests
    WHERE topic = 'queries.dlq'
    QUALIFY coalesce(id, '') = '' OR msg_id = max(msg_id) OVER (PARTITION BY run_id, id)
)
SELECT run_id, coalesce('http_' || last_error.status_code, last_error.error, 'unknown') AS cause,
       count(*) AS dead_letters, count(*) FILTER (is_valid) AS replayable,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM letters
GROUP BY ALL
