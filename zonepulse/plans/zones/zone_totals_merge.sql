WITH clean AS (
    SELECT latitude, longitude, CASE WHEN NOT isnan(area_in_meters) THEN area_in_meters END AS area_in_meters,
           CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
    FROM buildings
),
split_lines AS (
    SELECT file_name, line_no,
           [trim(field, ' "') FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,"])*)', 1)] AS fields
    FROM building_lines
),
numbers AS (
    SELECT file_name,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM split_lines
    WHERE line_no > 1
),
delivered AS (
    SELECT file_name,
           numbers[list_position(header.fields, 'latitude')] AS latitude,
           numbers[list_position(header.fields, 'longitude')] AS longitude,
           numbers[list_position(header.fields, 'area_in_meters')] AS area_in_meters,
           numbers[list_position(header.fields, 'confidence')] AS confidence
    FROM numbers
    JOIN (SELECT * FROM split_lines WHERE line_no = 1) AS header USING (file_name)
),
wanted AS (
    SELECT *, unnest([0.0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS confidence_min FROM zones
)
SELECT zone_id, confidence_min, count(confidence) AS n, count(file_name) AS n_added,
       coalesce(sum(area_in_meters), 0) AS total_area, count(confidence) / area_km2 AS density
FROM wanted
LEFT JOIN (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM delivered)
    ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    AND confidence >= confidence_min
GROUP BY zone_id, confidence_min, area_km2
