WITH RECURSIVE checked AS MATERIALIZED (
    SELECT *, coalesce(nullif(bins, 0), 5) AS size,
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
down AS (
    SELECT DISTINCT run_id, id, retry_count AS attempt, true AS is_down
    FROM requests
    WHERE topic IN ('queries.retry', 'queries.dlq') AND id <> ''
      AND (last_error.status_code >= 500 OR last_error.error IS NOT NULL)
),
tries AS MATERIALIZED (
    SELECT msg_id, attempt, run_id, cache_key, is_valid, arrived_at, coalesce(is_down, false) AS service_down,
           coalesce(retry_count, 0) + attempt - 1 AS failures,
           {'at': arrived_at + to_milliseconds(500 * (attempt - 1)), 'msg_id': msg_id} AS turn
    FROM (
        SELECT *, unnest(generate_series(1, greatest(1, 3 - coalesce(retry_count, 0))))::INTEGER AS attempt FROM checked
    )
    LEFT JOIN down USING (run_id, id, attempt)
),
misses AS (
    SELECT cache_key, min(turn) AS miss FROM tries WHERE is_valid AND NOT service_down GROUP BY cache_key
    UNION ALL
    SELECT cache_key, min(turn)
    FROM misses
    JOIN tries USING (cache_key)
    WHERE is_valid AND NOT service_down AND arrived_at >= miss['at'] + INTERVAL 3600 SECOND
    GROUP BY cache_key
),
attempts AS (
    SELECT tries.*, miss['msg_id'] AS source_msg_id, failures + (miss IS NULL)::INTEGER AS retry_count
    FROM tries
    LEFT JOIN misses
      ON misses.cache_key = tries.cache_key AND miss <= turn AND turn['at'] < miss['at'] + INTERVAL 3600 SECOND
    QUALIFY count(miss) OVER (PARTITION BY msg_id ORDER BY attempt ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) = 0
),
clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
assigned AS MATERIALIZED (
    SELECT zone_id AS home, area_in_meters, confidence
    FROM clean
    JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),
figures AS (
    SELECT r.*, totals.*,
           (SELECT count(*) FROM assigned WHERE home = zone_id AND confidence >= coalesce(confidence_min, 0))
               / (SELECT area_km2 FROM zones AS z WHERE z.zone_id = r.zone_id) AS dens_a,
           (SELECT count(*) FROM assigned WHERE home = zone_id_b AND confidence >= coalesce(confidence_min, 0))
               / (SELECT area_km2 FROM zones AS z WHERE z.zone_id = r.zone_id_b) AS dens_b
    FROM checked AS r, LATERAL (
        SELECT count(*) AS matches, sum(area_in_meters) AS area_sum, avg(area_in_meters) AS area_mean,
               coalesce(list(confidence), []) AS scores
        FROM assigned
        WHERE home = zone_id AND confidence >= coalesce(confidence_min, 0)
    ) AS totals
    WHERE msg_id IN (SELECT miss['msg_id'] FROM misses)
),
answers AS (
    SELECT msg_id AS source_msg_id,
           CASE WHEN query_type IN ('Q1', 'Q2') THEN matches END AS n,
           CASE WHEN query_type = 'Q2' THEN coalesce(area_sum, 0) END AS total_area,
           CASE WHEN query_type = 'Q2' THEN CASE WHEN matches = 0 THEN 0 ELSE area_mean END END AS avg_area,
           CASE WHEN query_type IN ('Q3', 'Q4') THEN dens_a END AS density,
           CASE WHEN query_type = 'Q4' THEN dens_b END AS density_b,
           CASE WHEN query_type = 'Q4' THEN CASE WHEN dens_a > dens_b THEN zone_id ELSE zone_id_b END END AS winner,
           CASE WHEN query_type = 'Q5' THEN [
               len([score FOR score IN scores IF score >= i * (1e0 / size)
                    AND CASE WHEN i = size - 1 THEN score <= 1 ELSE score < (i + 1) * (1e0 / size) END])
               FOR i IN range(size)
           ] END AS histogram
    FROM figures
)
SELECT msg_id, attempt, run_id, turn['at'] AS attempted_at, service_down,
       CASE WHEN source_msg_id = msg_id THEN 'miss_ok' WHEN source_msg_id IS NOT NULL THEN 'hit'
            WHEN retry_count >= 3 THEN 'dlq' ELSE 'retry' END AS outcome,
       retry_count, retry_count > 0 AS retried, source_msg_id, answers.* EXCLUDE (source_msg_id)
FROM attempts
LEFT JOIN answers USING (source_msg_id)
