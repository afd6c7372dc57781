WITH traffic AS (
    SELECT to_timestamp(300 * floor(epoch(arrived_at) / 300)) AS window_start, zone_id, zone_name, count(*) AS messages
    FROM requests
    JOIN zones USING (zone_id)
    WHERE topic = 'queries.main'
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY messages DESC, zone_id))::INTEGER AS zone_rank,
       zone_id, zone_name, messages, messages / sum(messages) OVER (PARTITION BY window_start) AS share
FROM traffic
QUALIFY zone_rank <= 5
