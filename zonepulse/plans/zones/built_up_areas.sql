WITH RECURSIVE clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
located AS (
    SELECT *, floor(latitude * 200)::INTEGER AS cell_lat, floor(longitude * 200)::INTEGER AS cell_lon,
           NOT EXISTS (
               SELECT 1 FROM zones WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
           ) AS uncovered
    FROM clean
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude + longitude)
),
dense AS MATERIALIZED (
    SELECT cell_lat, cell_lon
    FROM (SELECT cell_lat, cell_lon, count(*) AS n FROM located GROUP BY ALL)
    QUALIFY n >= avg(n) OVER ()
),
reached AS (
    SELECT [cell_lat, cell_lon] AS origin, cell_lat, cell_lon FROM dense
    UNION
    SELECT origin, dense.cell_lat, dense.cell_lon
    FROM reached
    JOIN dense ON dense.cell_lat BETWEEN reached.cell_lat - 1 AND reached.cell_lat + 1
        AND dense.cell_lon BETWEEN reached.cell_lon - 1 AND reached.cell_lon + 1
)
SELECT area[1] AS cell_lat, area[2] AS cell_lon, count(DISTINCT (cell_lat, cell_lon)) AS cells, count(*) AS n,
       count(*) FILTER (uncovered) AS n_uncovered,
       min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM located
JOIN (SELECT cell_lat, cell_lon, min(origin) AS area FROM reached GROUP BY ALL) USING (cell_lat, cell_lon)
GROUP BY area
