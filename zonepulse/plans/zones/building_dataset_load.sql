WITH split_lines AS (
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
)
SELECT * FROM delivered
WHERE EXISTS (SELECT 1 FROM zones WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max)
