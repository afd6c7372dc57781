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
    SELECT run_id, cache_key, unnest([10, 60, 300, 900, 3600]) AS ttl_s, min(handled_at) AS missed_at
    FROM checked
    WHERE is_valid
    GROUP BY run_id, cache_key
    UNION ALL
    SELECT run_id, cache_key, ttl_s, min(handled_at)
    FROM misses
    JOIN checked USING (run_id, cache_key)
    WHERE handled_at >= missed_at + to_seconds(ttl_s)
    GROUP BY run_id, cache_key, ttl_s
),
totals AS (
    SELECT run_id, count(*) AS messages, count(DISTINCT cache_key) AS distinct_keys
    FROM checked
    WHERE is_valid
    GROUP BY run_id
)
SELECT run_id, ttl_s, messages - count(*) AS hits, count(*) AS misses, distinct_keys,
       (messages - count(*)) / messages AS hit_rate
FROM misses
JOIN totals USING (run_id)
GROUP BY run_id, ttl_s, messages, distinct_keys
