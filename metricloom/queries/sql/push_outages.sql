SELECT first(push_id ORDER BY pushed_at, push_id) AS first_push_id, job, group_key, min(pushed_at) AS started_at,
    last(next_at ORDER BY pushed_at, push_id) AS recovered_at,
    count(*) AS failed_count, count(*) FILTER (http_status IS NULL) AS unanswered_count
FROM (
    SELECT *, sum(accepted::INT) OVER in_order AS successes, lead(pushed_at) OVER in_order AS next_at
    FROM push_rows
    WINDOW in_order AS (PARTITION BY job, entries ORDER BY pushed_at, push_id)
)
WHERE NOT accepted
GROUP BY job, entries, group_key, successes
