WITH RECURSIVE samples AS MATERIALIZED (
    SELECT run_id, t_rel, lag_main, row_number() OVER (PARTITION BY run_id ORDER BY t_rel) AS place
    FROM backlog_samples
),
states AS (
    SELECT DISTINCT run_id, 0::BIGINT AS place, false AS is_open, NULL::DOUBLE AS raised_at_s,
           NULL::DOUBLE AS cleared_at_s, NULL::BIGINT AS peak_lag, NULL::DOUBLE AS peak_at_s
    FROM samples
    UNION ALL
    SELECT states.run_id, samples.place,
           CASE WHEN is_open THEN lag_main > greatest(1, peak_lag / 20) ELSE lag_main >= 20 END,
           CASE WHEN is_open THEN raised_at_s WHEN lag_main >= 20 THEN t_rel END,
           CASE WHEN is_open AND lag_main <= greatest(1, peak_lag / 20) THEN t_rel END,
           CASE WHEN is_open AND peak_lag >= lag_main THEN peak_lag ELSE lag_main END,
           CASE WHEN is_open AND peak_lag >= lag_main THEN peak_at_s ELSE t_rel END
    FROM states
    JOIN samples ON samples.run_id = states.run_id AND samples.place = states.place + 1
)
SELECT run_id, raised_at_s, max(cleared_at_s) AS cleared_at_s, max(peak_lag) AS peak_lag, max(peak_at_s) AS peak_at_s
FROM states
WHERE raised_at_s IS NOT NULL
GROUP BY ALL
