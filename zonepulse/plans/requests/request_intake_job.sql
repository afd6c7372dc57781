WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM request_messages
    WHERE topic IN ('queries.main', 'queries.retry')
),
decoded AS (
    SELECT msg_id, run_id, topic, doc, doc ->> 'id' AS id, doc ->> 'type' AS query_type,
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
)
SELECT msg_id, run_id, topic, verdict,
       CASE verdict WHEN 'unreadable' THEN NULL WHEN 'bad_parameter' THEN 500 WHEN 'ok' THEN 200 ELSE 400 END AS status,
       id, query_type, zone_id, zone_id_b, confidence_min, bins, retry_count
FROM judged
