WITH slots AS (
    SELECT run_id, 5 * floor(epoch(arrived_at) / 5) AS start_s, count(*) AS messages
    FROM requests
    WHERE topic = 'queries.main'
    GROUP BY ALL
),
compared AS (
    SELECT *, min(start_s) OVER (PARTITION BY run_id) AS first_s,
           coalesce(sum(messages) OVER (
               PARTITION BY run_id ORDER BY start_s RANGE BETWEEN 15 PRECEDING AND 5 PRECEDING
           ), 0) AS earlier
    FROM slots
)
SELECT run_id, to_timestamp(start_s) AS slot_start, messages, earlier / 3 AS baseline,
       messages / nullif(baseline, 0) AS ratio
FROM compared
WHERE start_s >= first_s + 20 AND messages >= 20 AND messages >= earlier
