WITH assigned AS MATERIALIZED (
    SELECT zone_id, building
    FROM (SELECT *, row_number() OVER () AS building FROM buildings)
    JOIN zones ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
),
counted AS (
    SELECT a.zone_id AS zone_a, b.zone_id AS zone_b,
           (SELECT count(*) FROM assigned WHERE zone_id = a.zone_id) AS n_a,
           (SELECT count(*) FROM assigned WHERE zone_id = b.zone_id) AS n_b,
           (SELECT count(*) FROM assigned AS x JOIN assigned AS y USING (building)
            WHERE x.zone_id = a.zone_id AND y.zone_id = b.zone_id) AS n_shared
    FROM zones AS a
    JOIN zones AS b ON a.zone_id < b.zone_id
        AND a.lat_min <= b.lat_max AND b.lat_min <= a.lat_max AND a.lon_min <= b.lon_max AND b.lon_min <= a.lon_max
)
SELECT *, coalesce(n_shared / nullif(n_a + n_b - n_shared, 0), 0) AS shared_ratio FROM counted
