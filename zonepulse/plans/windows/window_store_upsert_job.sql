SELECT run_id, (window_start AT TIME ZONE 'UTC') || '_' || (window_end AT TIME ZONE 'UTC') AS doc_id,
       window_start, window_end, * EXCLUDE (run_id, window_start, window_end)
FROM window_updates
QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
