WITH ids AS (
    SELECT run_id, id, coalesce(id, '') <> '' AS is_named, coalesce(messages, 0) AS messages,
           coalesce(events, 0) AS events, s IS TRUE AS s, l IS TRUE AS l, events IS NOT NULL AS e,
           f IS TRUE AS f, d IS TRUE AS d
    FROM (
        SELECT run_id, id, count(*) AS messages,
               bool_or(topic = 'queries.main') AS s, bool_or(topic = 'queries.dlq') AS l
        FROM requests
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT run_id, id, count(*) AS events,
               bool_or(outcome IN ('hit', 'miss_ok', 'dlq')) AS f, bool_or(outcome = 'dlq') AS d
        FROM metric_events
        GROUP BY ALL
    ) USING (run_id, id)
)
SELECT run_id,
       count(*) FILTER (is_named AND s) AS sent,
       count(*) FILTER (is_named AND s AND f) AS finished,
       count(*) FILTER (is_named AND s AND e AND NOT f) AS unfinished,
       count(*) FILTER (is_named AND s AND NOT e) AS unreported,
       count(*) FILTER (is_named AND e AND NOT s) AS unsent,
       count(*) FILTER (is_named AND l AND NOT d) AS letters_without_event,
       count(*) FILTER (is_named AND d AND NOT l) AS events_without_letter,
       coalesce(sum(messages) FILTER (NOT is_named), 0)::BIGINT AS anonymous_messages,
       coalesce(sum(events) FILTER (NOT is_named), 0)::BIGINT AS anonymous_events
FROM ids
GROUP BY run_id
