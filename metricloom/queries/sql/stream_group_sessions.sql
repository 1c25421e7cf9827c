SELECT first(push_id ORDER BY pushed_at, push_id) AS first_push_id, job, group_key,
    min(pushed_at) AS started_at, max(pushed_at) AS ended_at,
    count(*) AS push_count, count(*) FILTER (NOT accepted) AS failed_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job, entries ORDER BY pushed_at, push_id) AS session_no
    FROM (
        SELECT *,
            pushed_at > lag(pushed_at) OVER (PARTITION BY job, entries ORDER BY pushed_at, push_id) + INTERVAL 30 MINUTE
                AS opens
        FROM push_rows
    )
)
GROUP BY job, entries, group_key, session_no
