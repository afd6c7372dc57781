WITH checked AS MATERIALIZED (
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
uses AS MATERIALIZED (
    SELECT *, lag(place) OVER (PARTITION BY cache_key ORDER BY place) AS last_place
    FROM (
        SELECT run_id, cache_key, row_number() OVER (ORDER BY run_id, handled_at, msg_id) AS place
        FROM checked
        WHERE is_valid
    )
),
distances AS (
    SELECT u.run_id, CASE WHEN u.last_place IS NOT NULL THEN count(DISTINCT other.cache_key) END AS distance
    FROM uses AS u
    LEFT JOIN uses AS other ON other.place > u.last_place AND other.place < u.place
    GROUP BY u.run_id, u.place, u.last_place
)
SELECT run_id, capacity, count(*) AS messages, count(*) FILTER (distance < capacity) AS hits,
       hits / messages AS hit_rate
FROM (SELECT *, unnest([8, 32, 128, 512]) AS capacity FROM distances)
GROUP BY run_id, capacity
