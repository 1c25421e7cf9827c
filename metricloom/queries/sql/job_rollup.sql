SELECT job, coalesce(role, 'all') AS role, base_name, kind, count(DISTINCT process_id) AS process_count,
    try_cast(sum(latest) AS BIGINT) AS total, max(latest) AS highest
FROM (
    SELECT coalesce(job, 'unknown') AS job, coalesce(role, 'unknown') AS role, process_id, metric_name, base_name, kind,
        arg_max(metric_count, snapshot_id) AS latest
    FROM reading_rows
    LEFT JOIN identities USING (process_id)
    WHERE kind IN ('counter', 'meter') AND metric_count IS NOT NULL
    GROUP BY ALL
) series
GROUP BY job, base_name, kind, ROLLUP (series.role)
