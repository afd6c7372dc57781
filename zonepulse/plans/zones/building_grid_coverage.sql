WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
located AS (
    SELECT *, floor(latitude * 100)::INTEGER AS cell_lat, floor(longitude * 100)::INTEGER AS cell_lon,
           NOT EXISTS (
               SELECT 1 FROM zones WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
           ) AS uncovered
    FROM clean
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude + longitude)
)
SELECT cell_lat, cell_lon, count(*) AS n, count(*) FILTER (uncovered) AS n_uncovered,
       coalesce(sum(area_in_meters), 0) AS total_area, avg(confidence) AS avg_confidence
FROM located
GROUP BY ALL
