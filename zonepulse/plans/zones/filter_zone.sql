SELECT zone_id, zone_name, latitude, longitude,
       CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters, confidence
FROM buildings
JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
WHERE zone_id = 'Z1' AND confidence >= 0.7 AND NOT isnan(confidence)
