WITH writes AS (
    SELECT *, started_at + to_microseconds(round(down_at_s * 1e6)::BIGINT) AS outage_start,
           CASE
               WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(ingested_at AS TIMESTAMPTZ)
               WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(ingested_at || 'Z' AS TIMESTAMPTZ)
               ELSE try_strptime(left(ingested_at, 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC'
           END AS written_at
    FROM window_updates
    JOIN runs USING (run_id)
    WHERE down_at_s >= 0 AND down_duration_s > 0
)
SELECT run_id, outage_start,
       min(written_at) FILTER (retry_rate >= 0.1 AND window_end > outage_start AND written_at >= outage_start)
           AS visible_at,
       (epoch_us(visible_at) - epoch_us(outage_start)) / 1e6 AS delay_s,
       (delay_s < down_duration_s) IS TRUE AS seen_while_down
FROM writes
GROUP BY run_id, outage_start, down_duration_s
