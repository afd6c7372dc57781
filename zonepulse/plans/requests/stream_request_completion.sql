SELECT msg_id, r.run_id, r.id, coalesce(outcome, 'overdue') AS outcome, seq AS event_seq
FROM requests AS r
LEFT JOIN metric_events AS e ON e.run_id = r.run_id AND e.id = r.id AND outcome IN ('hit', 'miss_ok', 'dlq')
    AND ts BETWEEN epoch_us(arrived_at) / 1e6 AND epoch_us(arrived_at) / 1e6 + 60
WHERE topic = 'queries.main' AND r.id <> ''
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ts, seq) = 1
