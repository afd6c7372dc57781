WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
assigned AS MATERIALIZED (
    SELECT zone_id AS home, area_in_meters, confidence
    FROM clean
    JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),
checked AS (
    SELECT *, coalesce(nullif(bins, 0), 5) AS size,
           coalesce(
               query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND zone_id IN (SELECT zone_id FROM zones)
               AND (query_type <> 'Q4' OR zone_id_b IN (SELECT zone_id FROM zones))
               AND (query_type <> 'Q5' OR coalesce(bins, 0) >= 0), false) AS is_valid
    FROM requests
    WHERE topic IN ('queries.main', 'queries.retry')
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
    WHERE is_valid
)
SELECT msg_id, 200 AS status,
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
UNION ALL BY NAME
SELECT msg_id, 400 AS status FROM checked WHERE NOT is_valid
