WITH RECURSIVE checked AS MATERIALIZED (
    SELECT *, arrived_at AS handled_at,
           coalesce(
               query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
               AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
               AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false) AS is_valid,
           dense_rank() OVER (ORDER BY
               {'run': run_id, 'type': query_type, 'zone': zone_id,
                'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN confidence_min END,
                'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
                'bins': CASE WHEN query_type = 'Q5' THEN bins END}) AS cache_key
    FROM requests
    WHERE topic = 'queries.main'
),
misses AS (
    SELECT cache_key, min({'at': handled_at, 'msg_id': msg_id}) AS miss FROM checked WHERE is_valid GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min({'at': handled_at, 'msg_id': msg_id})
    FROM misses
    JOIN checked USING (cache_key)
    WHERE handled_at >= miss['at'] + INTERVAL 3600 SECOND
    GROUP BY cache_key
),
served AS (
    SELECT checked.*, miss['msg_id'] AS source_msg_id, miss['at'] + INTERVAL 3600 SECOND AS expires_at,
           CASE WHEN miss['msg_id'] = msg_id THEN 'miss_ok' ELSE 'hit' END AS outcome
    FROM checked
    JOIN misses USING (cache_key)
    WHERE handled_at >= miss['at'] AND handled_at < miss['at'] + INTERVAL 3600 SECOND
)
SELECT msg_id, run_id, outcome, source_msg_id, expires_at FROM served
