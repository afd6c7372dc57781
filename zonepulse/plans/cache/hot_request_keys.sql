WITH counts AS (
    SELECT run_id, query_type, zone_id, CASE WHEN query_type <> 'Q5' THEN confidence_min END AS confidence_min,
           CASE WHEN query_type = 'Q4' THEN zone_id_b END AS zone_id_b,
           CASE WHEN query_type = 'Q5' THEN bins END AS bins, count(*) AS messages
    FROM requests
    WHERE topic = 'queries.main' AND coalesce(
        query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
        AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
        AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false)
    GROUP BY ALL
)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY messages DESC, query_type, zone_id,
           confidence_min NULLS FIRST, zone_id_b NULLS FIRST, bins NULLS FIRST))::INTEGER AS key_rank,
       * EXCLUDE (run_id), messages / sum(messages) OVER (PARTITION BY run_id) AS share
FROM counts
QUALIFY key_rank <= 10
