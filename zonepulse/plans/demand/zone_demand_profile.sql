SELECT zone_id,
       (SELECT count(*) FROM buildings
        WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
            AND confidence >= 0 AND NOT isnan(confidence)) AS n_buildings,
       (SELECT count(*) FROM requests AS r WHERE topic = 'queries.main' AND r.zone_id = zones.zone_id) AS asked,
       (SELECT count(*) FROM requests
        WHERE topic = 'queries.main' AND query_type = 'Q4' AND zone_id_b = zones.zone_id) AS asked_as_second,
       coalesce(dlq_events, 0) AS dlq_events, coalesce(hit_rate, 0) AS hit_rate,
       coalesce(compute_s, 0) AS compute_s, miss_avg_ms
FROM zones
LEFT JOIN (
    SELECT zona, count(*) FILTER (outcome = 'dlq') AS dlq_events,
           avg((outcome = 'hit')::INTEGER) FILTER (outcome IN ('hit', 'miss_ok')) AS hit_rate,
           sum(latencia_ms) FILTER (outcome = 'miss_ok' AND latencia_ms > 0) / 1000 AS compute_s,
           avg(latencia_ms) FILTER (outcome = 'miss_ok' AND latencia_ms > 0) AS miss_avg_ms
    FROM metric_events
    GROUP BY zona
) ON zona = zone_id
