WITH current_windows AS (
    SELECT * FROM window_updates QUALIFY write_seq = max(write_seq) OVER (PARTITION BY run_id, window_start)
),
delays AS (
    SELECT run_id, window_end,
           CASE
               WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(ingested_at AS TIMESTAMPTZ)
               WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(ingested_at || 'Z' AS TIMESTAMPTZ)
               ELSE try_strptime(left(ingested_at, 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC'
           END AS written_at,
           (epoch_us(written_at) - epoch_us(window_end)) / 1e6 AS viz_latency_s
    FROM current_windows
)
SELECT run_id, window_end, written_at AS ingested_at, viz_latency_s FROM delays WHERE written_at IS NOT NULL
