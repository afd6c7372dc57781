WITH first_messages AS (
    SELECT run_id, id,
           {'type': query_type, 'zone': zone_id,
            'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN confidence_min END,
            'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
            'bins': CASE WHEN query_type = 'Q5' THEN bins END} AS cache_key
    FROM requests
    WHERE topic = 'queries.main'
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY msg_id) = 1
),
misses AS (
    SELECT run_id, id, ts, seq, greatest(coalesce(latencia_ms, 0), 0) AS cost
    FROM metric_events
    WHERE outcome = 'miss_ok' AND ts > 0 AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, id, ts ORDER BY seq) = 1
),
aged AS (
    SELECT run_id, cost, ts - lag(ts) OVER (PARTITION BY run_id, cache_key ORDER BY ts, seq) - cost / 1000 AS age
    FROM misses
    JOIN first_messages USING (run_id, id)
)
SELECT run_id,
       CASE WHEN age IS NULL THEN 'first_use' WHEN age < 0 THEN 'concurrent' WHEN age >= 3600 THEN 'expired'
            ELSE 'evicted' END AS cause,
       count(*) AS misses, sum(cost) AS compute_ms
FROM aged
GROUP BY ALL
