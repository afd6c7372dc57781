WITH fronts AS (
    SELECT run_id, ts, 30 * floor(ts / 30) AS start_s,
           max(ts) OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM metric_events
    WHERE ts > 0
),
trials AS (
    SELECT *, (start_s + 30 <= front - allowance_s)::INTEGER + (start_s + 60 <= front - allowance_s)::INTEGER AS closed
    FROM (SELECT *, unnest([0, 30, 120, 600, 3600]) AS allowance_s FROM fronts)
)
SELECT run_id, allowance_s, count(*) AS events, count(*) FILTER (ts < front) AS out_of_order,
       count(*) FILTER (closed = 1) AS lost_one, count(*) FILTER (closed = 2) AS lost_both
FROM trials
GROUP BY ALL
