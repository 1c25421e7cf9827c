SELECT *, quantile_disc(task_seconds, 0.5) OVER app AS app_seconds, count(*) OVER app AS peer_count
FROM (
    SELECT process_id, app_id, last(quantiles[1] ORDER BY snapshot_id, metric_name) / 1e9 AS task_seconds
    FROM reading_rows
    JOIN identities USING (process_id)
    WHERE role = 'executor' AND kind = 'timer' AND suffix(metric_name, 'tasks.run-time')
        AND metric_count > 0 AND isfinite(quantiles[1]) AND quantiles[1] > 0
    GROUP BY ALL
)
WINDOW app AS (PARTITION BY app_id)
QUALIFY peer_count >= 3 AND task_seconds > 2 * app_seconds
