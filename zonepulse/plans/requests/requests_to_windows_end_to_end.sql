WITH RECURSIVE checked AS MATERIALIZED (
    SELECT *, arrived_at AS handled_at,
           coalesce(
               query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
               AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
               AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false) AS is_valid,
           dense_rank() OVER (ORDER BY
               {'run': run_id, 'type': query_type, 'zone': zone_id,
                'threshold': CASE WHEN query_type IS DISTINCT FROM 'Q5' THEN confidence_min END,
                'zone_b': CASE WHEN query_type = 'Q4' THEN zone_id_b END,
                'bins': CASE WHEN query_type = 'Q5' THEN bins END}) AS cache_key
    FROM requests
    WHERE topic = 'queries.main'
),
misses AS (
    SELECT cache_key, min({'at': handled_at, 'msg_id': msg_id}) AS miss FROM checked WHERE is_valid GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min({'at': handled_at, 'msg_id': msg_id})
    FROM misses
    JOIN checked USING (cache_key)
    WHERE handled_at >= miss['at'] + INTERVAL 3600 SECOND
    GROUP BY cache_key
),
served AS (
    SELECT checked.*, miss['msg_id'] AS source_msg_id, miss['at'] + INTERVAL 3600 SECOND AS expires_at,
           CASE WHEN miss['msg_id'] = msg_id THEN 'miss_ok' ELSE 'hit' END AS outcome
    FROM checked
    JOIN misses USING (cache_key)
    WHERE handled_at >= miss['at'] AND handled_at < miss['at'] + INTERVAL 3600 SECOND
),
failed AS (
    SELECT *, coalesce(retry_count, 0) + attempt AS failures,
           arrived_at + to_milliseconds(500 * (attempt - 1)) AS attempted_at
    FROM (
        SELECT *, unnest(generate_series(1, greatest(1, 3 - coalesce(retry_count, 0))))::INTEGER AS attempt
        FROM checked
        WHERE NOT is_valid
    )
),
events AS (
    SELECT run_id, arrived_at AS attempted_at, outcome FROM served
    UNION ALL
    SELECT run_id, attempted_at, CASE WHEN failures >= 3 THEN 'dlq' ELSE 'retry' END FROM failed
),
counted AS (
    SELECT run_id, to_timestamp((epoch_us(attempted_at) // 30000000 - back) * 30) AS window_start,
           count(*) AS total_events, count(*) FILTER (outcome = 'hit') AS hit_events,
           count(*) FILTER (outcome = 'miss_ok') AS miss_ok_events, count(*) FILTER (outcome = 'retry') AS retry_events,
           count(*) FILTER (outcome = 'dlq') AS dlq_count, hit_events + miss_ok_events AS ok
    FROM events, range(2) AS slides (back)
    GROUP BY run_id, window_start
)
SELECT run_id, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       total_events, hit_events, miss_ok_events, retry_events, dlq_count, ok::DOUBLE AS throughput_per_min,
       CASE WHEN ok = 0 THEN 0 ELSE (hit_events * 20000 + ok) // (2 * ok) END / 1e4 AS hit_rate,
       (retry_events * 20000 + total_events) // (2 * total_events) / 1e4 AS retry_rate
FROM counted
