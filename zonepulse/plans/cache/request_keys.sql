WITH printed AS (
    SELECT msg_id, query_type, coalesce(zone_id, 'None') AS z, coalesce(zone_id_b, 'None') AS b,
           coalesce(confidence_min::VARCHAR, 'None') AS c, coalesce(bins::VARCHAR, 'None') AS bins
    FROM requests
)
SELECT msg_id,
       CASE query_type
           WHEN 'Q1' THEN 'count:' || z || ':conf=' || c
           WHEN 'Q2' THEN 'area:' || z || ':conf=' || c
           WHEN 'Q3' THEN 'density:' || z || ':conf=' || c
           WHEN 'Q4' THEN 'compare:density:' || z || ':' || b || ':conf=' || c
           WHEN 'Q5' THEN 'confidence_dist:' || z || ':bins=' || bins
           ELSE 'unknown:' || z || ':' || coalesce(query_type, 'None')
       END AS request_key,
       request_key || CASE WHEN query_type = 'Q5' THEN ':conf=' || c ELSE '' END AS result_key
FROM printed
