SELECT app_id, base_name, grid_time, count(*) AS series_count, sum(gauge_value) AS total, max(gauge_value) AS highest
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, reported_at) + to_minutes(ahead) AS grid_time
    FROM reading_rows, range(6) minutes(ahead)
    WHERE kind = 'gauge' AND isfinite(gauge_value)
        AND reported_at <= grid_time AND reported_at > grid_time - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY process_id, metric_name, grid_time ORDER BY reported_at DESC, snapshot_id DESC
    ) = 1
)
JOIN processes USING (process_id)
WHERE app_id IS NOT NULL
GROUP BY ALL
