WITH main AS MATERIALIZED (
    SELECT msg_id, run_id, id, epoch_us(arrived_at) / 1e6 AS t,
           dense_rank() OVER (ORDER BY
               {'run': run_id, 'type': query_type, 'zone': zone_id,
                'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN confidence_min END,
                'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
                'bins': CASE WHEN query_type = 'Q5' THEN bins END}) AS cache_key
    FROM requests
    WHERE topic = 'queries.main'
),
writes AS (
    SELECT seq, ts, arg_min(cache_key, msg_id) AS cache_key
    FROM metric_events
    JOIN main USING (run_id, id)
    WHERE outcome = 'miss_ok' AND ts > 0 AND id <> ''
    GROUP BY seq, ts
)
SELECT msg_id, run_id, seq IS NOT NULL AS found, seq AS event_seq, ts AS written_ts
FROM main
LEFT JOIN writes ON writes.cache_key = main.cache_key AND ts <= t AND t < ts + 3600
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ts DESC, seq DESC) = 1
