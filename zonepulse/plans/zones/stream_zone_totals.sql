WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
wanted AS (
    SELECT *, unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min FROM zones
)
SELECT zone_id, confidence_min, count(confidence) AS n, count(confidence) / area_km2 AS density,
       coalesce(sum(area_in_meters), 0) AS total_area,
       CASE WHEN count(confidence) = 0 THEN 0 ELSE avg(area_in_meters) END AS avg_area
FROM wanted
LEFT JOIN clean ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    AND confidence >= confidence_min
GROUP BY zone_id, confidence_min, area_km2
