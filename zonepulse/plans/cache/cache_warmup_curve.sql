WITH numbered AS (
    SELECT run_id, dist, outcome, (row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) - 1) // 100 AS block_no
    FROM metric_events
    JOIN runs USING (run_id)
    WHERE outcome IN ('hit', 'miss_ok') AND ts > 0
),
blocks AS (
    SELECT dist, block_no, count(DISTINCT run_id) AS run_count, count(*) AS answered,
           count(*) FILTER (outcome = 'hit') AS hits
    FROM numbered
    GROUP BY ALL
)
SELECT *, hits / answered AS hit_rate, sum(hits) OVER so_far / sum(answered) OVER so_far AS cumulative_hit_rate
FROM blocks
WINDOW so_far AS (PARTITION BY dist ORDER BY block_no)
