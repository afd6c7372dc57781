WITH clean AS (
    SELECT CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
           CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
           CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
placed AS (
    SELECT clean.*, 1 AS present, coalesce(zone_id, '') AS zone_id,
           CASE WHEN zone_id IS NOT NULL THEN 'zone'
                WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN 'outside'
                ELSE 'unlocated' END AS placement
    FROM clean
    LEFT JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),
places AS (
    SELECT 'zone' AS placement, zone_id FROM zones UNION ALL VALUES ('outside', ''), ('unlocated', '')
)
SELECT placement, zone_id, count(present) AS n,
       count(present) - count(area_in_meters) AS missing_area,
       count(present) - count(confidence) AS missing_confidence,
       count(*) FILTER (area_in_meters <= 0) AS bad_area,
       count(*) FILTER (confidence < 0 OR confidence > 1) AS bad_confidence,
       count(present) - count(DISTINCT (latitude, longitude, area_in_meters, confidence)) FILTER (present = 1)
           AS extra_copies
FROM places
LEFT JOIN placed USING (placement, zone_id)
GROUP BY ALL
