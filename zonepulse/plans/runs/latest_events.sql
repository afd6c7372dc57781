SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY seq))::INTEGER AS row_no, seq, id, consumer_id,
       tipo AS query_type, zona AS zone_id, outcome, retry_count, retried, latencia_ms AS latency_ms, created_at, ts
FROM (SELECT * FROM metric_events QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) <= 100)
