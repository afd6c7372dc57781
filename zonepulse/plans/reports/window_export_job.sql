WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY window_end) AS row_no,
       * EXCLUDE (run_id, write_seq, batch_no, ingested_at)
FROM current_windows
