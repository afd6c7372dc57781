WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
           doc ->> 'event_time' AS time_text
    FROM metric_messages
),
decoded AS (
    SELECT run_id, floor(epoch(arrived_at) / 10800) AS delivery, doc ->> 'outcome' AS outcome,
           CASE
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(time_text AS TIMESTAMPTZ)
               WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
           END AS event_time
    FROM parsed
),
cut_offs AS (
    SELECT delivery,
           max(max(epoch(event_time))) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120
               AS cut_off
    FROM decoded
    GROUP BY delivery
),
placed AS (
    SELECT *, 30 * floor(epoch(event_time) / 30) - unnest([0, 30]) AS start_s FROM decoded WHERE event_time IS NOT NULL
)
SELECT run_id, to_timestamp(start_s) AS window_start, count(*) AS total_events,
       count(*) FILTER (outcome IN ('hit', 'miss_ok')) AS ok_events,
       count(*) FILTER (outcome = 'retry') AS retry_events, count(*) FILTER (outcome = 'dlq') AS dlq_count
FROM placed
JOIN cut_offs USING (delivery)
WHERE cut_off IS NULL OR start_s + 60 > cut_off
GROUP BY ALL
