WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
           doc ->> 'event_time' AS time_text
    FROM metric_messages
),
decoded AS (
    SELECT msg_id, run_id, doc, doc ->> 'id' AS id, doc ->> 'consumer_id' AS consumer_id,
           doc ->> 'tipo' AS query_type, doc ->> 'zona' AS zone_id, doc ->> 'outcome' AS outcome,
           CASE WHEN json_type(doc, '$.retry_count') IN ('BIGINT', 'UBIGINT')
                THEN (doc ->> 'retry_count')::INTEGER END AS retry_count,
           CASE WHEN json_type(doc, '$.retried') = 'BOOLEAN' THEN (doc ->> 'retried')::BOOLEAN END AS retried,
           CASE WHEN json_type(doc, '$.latencia_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'latencia_ms')::DOUBLE END AS latency_ms,
           CASE WHEN json_type(doc, '$.created_at') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'created_at')::DOUBLE END AS created_at,
           CASE WHEN json_type(doc, '$.ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'ts')::DOUBLE END AS ts,
           CASE
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(time_text AS TIMESTAMPTZ)
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
           END AS event_time
    FROM parsed
)
SELECT msg_id, run_id,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN event_time IS NULL THEN 'bad_time' ELSE 'ok' END AS verdict,
       * EXCLUDE (msg_id, run_id, doc)
FROM decoded
