WITH RECURSIVE errors AS (
    SELECT run_id, id, retry_count - 1 AS failures, arg_max(last_error, msg_id) AS service_error
    FROM requests
    WHERE topic IN ('queries.retry', 'queries.dlq') AND id <> '' AND last_error IS NOT NULL
    GROUP BY ALL
),
checked AS MATERIALIZED (
    SELECT *, arrived_at + to_milliseconds(CASE WHEN topic = 'queries.retry' THEN 500 ELSE 0 END) AS handled_at,
           {'at': handled_at, 'msg_id': msg_id} AS turn,
           coalesce(
               query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
               AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
               AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false) AS is_valid,
           dense_rank() OVER (ORDER BY
               {'run': run_id, 'type': query_type, 'zone': zone_id,
                'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN confidence_min END,
                'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
                'bins': CASE WHEN query_type = 'Q5' THEN bins END}) AS cache_key
    FROM (SELECT *, coalesce(retry_count, 0) AS failures FROM requests)
    LEFT JOIN errors USING (run_id, id, failures)
    WHERE topic IN ('queries.main', 'queries.retry')
),
answerable AS MATERIALIZED (
    SELECT cache_key, turn FROM checked WHERE is_valid AND service_error IS NULL
),
misses AS (
    SELECT cache_key, min(turn) AS miss FROM answerable GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min(turn)
    FROM misses
    JOIN answerable USING (cache_key)
    WHERE turn['at'] >= miss['at'] + INTERVAL 3600 SECOND
    GROUP BY cache_key
)
SELECT msg_id, run_id, topic,
       CASE WHEN miss['msg_id'] = msg_id THEN 'miss_ok' WHEN miss IS NOT NULL THEN 'hit'
            WHEN failures >= 2 THEN 'dlq' ELSE 'retry' END AS outcome,
       failures + (miss IS NULL)::INTEGER AS retry_count,
       CASE WHEN miss IS NULL THEN 'queries.' || outcome END AS next_topic,
       CASE WHEN NOT is_valid AND service_error IS NULL THEN 'http_400'
            WHEN miss IS NULL THEN coalesce('http_' || service_error.status_code, service_error.error, 'unknown')
       END AS cause
FROM checked
LEFT JOIN misses
    ON checked.cache_key = misses.cache_key AND turn >= miss AND handled_at < miss['at'] + INTERVAL 3600 SECOND
