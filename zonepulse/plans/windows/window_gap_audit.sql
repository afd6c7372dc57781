WITH neighbours AS (
    SELECT *, lag(window_start) OVER (PARTITION BY run_id ORDER BY window_start) AS earlier
    FROM (SELECT DISTINCT run_id, window_start FROM window_updates)
)
SELECT run_id, earlier + INTERVAL 30 SECOND AS first_missing, window_start - INTERVAL 30 SECOND AS last_missing,
       (epoch(window_start) - epoch(earlier))::BIGINT // 30 - 1 AS missing_windows
FROM neighbours
WHERE window_start > earlier + INTERVAL 30 SECOND
