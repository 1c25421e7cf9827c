SELECT process_id, snapshot_id, metric_name, l.reported_at, l.kind, l.metric_count,
    coalesce(gauge_num, gauge_flag::INT) AS gauge_value, coalesce(quantile_count, 0) AS quantile_count,
    if(r.kind IS NULL, 'inserted', 'replaced') AS outcome
FROM judged_lines l
LEFT JOIN reading_rows r USING (process_id, snapshot_id, metric_name)
WHERE status = 'loaded'
UNION ALL
SELECT process_id, snapshot_id, metric_name, reported_at, kind, metric_count, gauge_value,
    coalesce(len(quantiles), 0)::INT, 'kept'
FROM reading_rows
ANTI JOIN judged_lines USING (process_id, snapshot_id, metric_name)
