SELECT family_name, hour_start, count(*) AS active_series,
    count(*) FILTER (hour_start = first_hour) AS new_series, count(*) FILTER (hour_start = last_hour) AS ended_series
FROM (
    SELECT *, min(hour_start) OVER series AS first_hour, max(hour_start) OVER series AS last_hour
    FROM (
        SELECT DISTINCT family_name, process_id, sample_name, list_sort(labels) AS labels,
            time_bucket(INTERVAL 1 HOUR, reported_at) AS hour_start
        FROM sample_rows
    )
    WINDOW series AS (PARTITION BY family_name, process_id, sample_name, labels)
)
GROUP BY ALL
