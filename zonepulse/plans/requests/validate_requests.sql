WITH judged AS (
    SELECT *, CASE
        WHEN NOT coalesce(zone_id IN (SELECT zone_id FROM zones), false) THEN 'bad_zone'
        WHEN query_type = 'Q4' AND NOT coalesce(zone_id_b IN (SELECT zone_id FROM zones), false) THEN 'bad_zone_b'
        WHEN query_type = 'Q5' AND bins < 0 THEN 'bad_bins'
        WHEN NOT coalesce(query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), false) THEN 'bad_type'
        ELSE 'ok' END AS verdict
    FROM requests
)
SELECT msg_id, query_type, zone_id, zone_id_b, coalesce(confidence_min, 0) AS confidence_min,
       coalesce(nullif(bins, 0), 5) AS bins, coalesce(retry_count, 0) AS retry_count,
       verdict, CASE verdict WHEN 'ok' THEN 200 ELSE 400 END AS status
FROM judged
