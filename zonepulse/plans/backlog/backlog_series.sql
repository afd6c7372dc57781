WITH lags AS (
    SELECT run_id, sampled_at, topic,
           CASE WHEN count(poll_error) > 0 THEN 0
                ELSE greatest(sum(coalesce(end_offset, 0) - coalesce(committed_offset, 0)), 0) END AS lag
    FROM offset_snapshots
    GROUP BY ALL
)
SELECT run_id, sampled_at,
       (epoch_us(sampled_at) - min(epoch_us(sampled_at)) OVER (PARTITION BY run_id)) / 1e6 AS t_rel,
       coalesce(sum(lag) FILTER (topic = 'queries.main'), 0)::BIGINT AS lag_main,
       coalesce(sum(lag) FILTER (topic = 'queries.retry'), 0)::BIGINT AS lag_retry,
       coalesce(sum(lag) FILTER (topic = 'queries.dlq'), 0)::BIGINT AS lag_dlq,
       lag_main + lag_retry + lag_dlq AS lag_total
FROM lags
GROUP BY run_id, sampled_at
