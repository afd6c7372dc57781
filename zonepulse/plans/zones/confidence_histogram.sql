WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
wanted AS (
    SELECT *, unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min FROM zones
),
buckets AS (
    SELECT *, bucket * (1e0 / bins) AS bucket_min,
           CASE WHEN bucket = bins - 1 THEN 1e0 ELSE (bucket + 1) * (1e0 / bins) END AS bucket_max
    FROM (SELECT *, unnest(range(bins))::INTEGER AS bucket FROM (SELECT *, unnest([3, 5, 7, 10]) AS bins FROM wanted))
),
assigned AS (
    SELECT zone_id, confidence
    FROM clean
    JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
)
SELECT buckets.zone_id, confidence_min, bins, bucket, bucket_min, bucket_max, count(confidence) AS n
FROM buckets
LEFT JOIN assigned ON assigned.zone_id = buckets.zone_id AND confidence >= confidence_min
    AND confidence >= bucket_min AND (confidence < bucket_max OR (bucket = bins - 1 AND confidence = 1))
GROUP BY ALL
