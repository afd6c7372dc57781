WITH RECURSIVE parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM request_messages
    WHERE topic = 'queries.main'
),
decoded AS (
    SELECT msg_id, run_id, arrived_at, doc, doc ->> 'id' AS id, doc ->> 'type' AS query_type,
           doc ->> 'zone_id' AS zone_id, doc ->> 'zone_id_b' AS zone_id_b,
           CASE WHEN NOT json_exists(doc, '$.confidence_min') THEN 0
                ELSE try_cast(doc ->> 'confidence_min' AS DOUBLE) END AS confidence_min,
           CASE WHEN doc IS NOT NULL AND coalesce(doc ->> 'bins', '') IN ('', '0', '[]', '{}') THEN 5
                ELSE try_cast(doc ->> 'bins' AS INTEGER) END AS bins,
           CASE WHEN doc IS NOT NULL THEN coalesce(try_cast(doc ->> 'retry_count' AS INTEGER), 0) END AS retry_count
    FROM parsed
),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN confidence_min IS NULL OR bins IS NULL AND json_type(doc, '$.bins') = 'VARCHAR' THEN 'bad_parameter'
        WHEN NOT coalesce(zone_id IN (SELECT zone_id FROM zones), false) THEN 'bad_zone'
        WHEN query_type = 'Q4' AND NOT coalesce(zone_id_b IN (SELECT zone_id FROM zones), false) THEN 'bad_zone_b'
        WHEN query_type = 'Q5' AND bins < 0 THEN 'bad_bins'
        WHEN NOT coalesce(query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), false) THEN 'bad_type'
        ELSE 'ok' END AS verdict
    FROM decoded
),
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY
               {'run': run_id, 'type': query_type, 'zone': zone_id,
                'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN doc ->> 'confidence_min' END,
                'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
                'bins': CASE WHEN query_type = 'Q5' THEN doc ->> 'bins' END}) AS cache_key
    FROM judged
    WHERE doc IS NOT NULL
),
tries AS MATERIALIZED (
    SELECT *, {'at': arrived_at + to_milliseconds(500 * (attempt - 1)), 'msg_id': msg_id} AS turn
    FROM (SELECT *, unnest(generate_series(1, greatest(1, 3 - retry_count)))::INTEGER AS attempt FROM keyed)
),
misses AS (
    SELECT cache_key, min(turn) AS miss FROM tries WHERE verdict = 'ok' AND attempt = 1 GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min(turn)
    FROM misses
    JOIN tries USING (cache_key)
    WHERE verdict = 'ok' AND attempt = 1 AND arrived_at >= miss['at'] + INTERVAL 3600 SECOND
    GROUP BY cache_key
),
ended AS (
    SELECT msg_id, run_id, verdict, arg_min(miss['msg_id'], attempt) AS source_msg_id,
           coalesce(min(attempt) FILTER (miss IS NOT NULL), max(attempt)) AS attempts
    FROM tries
    LEFT JOIN misses
      ON misses.cache_key = tries.cache_key AND miss <= turn AND turn['at'] < miss['at'] + INTERVAL 3600 SECOND
    GROUP BY msg_id, run_id, verdict
)
SELECT msg_id, run_id,
       CASE WHEN source_msg_id = msg_id THEN 'miss_ok' WHEN source_msg_id IS NULL THEN 'dlq' ELSE 'hit' END AS outcome,
       attempts,
       CASE WHEN attempts > 1 OR source_msg_id IS NULL THEN if(verdict = 'bad_parameter', 500, 400) END AS error_status,
       source_msg_id
FROM ended
UNION ALL
SELECT msg_id, run_id, verdict, 0, NULL, NULL FROM judged WHERE doc IS NULL
