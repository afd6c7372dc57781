WITH judged AS (
    SELECT *, CASE
        WHEN NOT coalesce(zone_id IN (SELECT zone_id FROM zones), false) THEN 'bad_zone'
        WHEN query_type = 'Q4' AND NOT coalesce(zone_id_b IN (SELECT zone_id FROM zones), false) THEN 'bad_zone_b'
        WHEN query_type = 'Q5' AND bins < 0 THEN 'bad_bins'
        WHEN NOT coalesce(query_type IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), false) THEN 'bad_type'
        ELSE 'ok' END AS verdict
    FROM requests
)
SELECT run_id, topic, verdict, count(*) AS messages,
       count(*) FILTER (confidence_min IS NULL) AS default_threshold,
       count(*) FILTER (query_type = 'Q5' AND coalesce(bins, 0) = 0) AS default_bins,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, topic) AS share
FROM judged
GROUP BY run_id, topic, verdict
