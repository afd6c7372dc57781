SELECT seq, run_id, nullif(id, '') AS msg_key, * EXCLUDE (seq, run_id),
       coalesce(make_timestamp(round(ts * 1e6)::BIGINT), TIMESTAMP '2025-03-04 06:00:00') AT TIME ZONE 'UTC'
           AS event_time
FROM metric_events
WHERE coalesce(id, consumer_id, tipo, zona, outcome) IS NOT NULL OR retried IS NOT NULL
    OR coalesce(retry_count, latencia_ms, created_at, ts) IS NOT NULL
