SELECT process_id, snapshot_id, metric_name, kind, metric_count, gauge_value
FROM reading_rows
WHERE regexp_full_match(metric_name, '.*[.](tasks|shuffle)[.].*')
