WITH letters AS (
    SELECT * FROM requests
    WHERE topic = 'queries.dlq' AND id <> ''
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY run_id, id)
)
SELECT run_id, id, msg_id AS source_msg_id, query_type, zone_id, zone_id_b, confidence_min, bins,
       0 AS retry_count, created_at
FROM letters
ANTI JOIN (SELECT run_id, id FROM metric_events WHERE outcome IN ('hit', 'miss_ok')) USING (run_id, id)
WHERE coalesce(
    query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
    AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
    AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false)
