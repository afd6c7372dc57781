WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
wanted AS (
    SELECT *, unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min FROM zones
),
densities AS (
    SELECT zone_id, zone_name, confidence_min, count(confidence) / area_km2 AS density
    FROM wanted
    LEFT JOIN clean ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
        AND confidence >= confidence_min
    GROUP BY zone_id, zone_name, confidence_min, area_km2
)
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, confidence_min, a.density AS dens_a, b.density AS dens_b,
       CASE WHEN a.density > b.density THEN a.zone_id ELSE b.zone_id END AS winner
FROM densities AS a
JOIN densities AS b USING (confidence_min)
