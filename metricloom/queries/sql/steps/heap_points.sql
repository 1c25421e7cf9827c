SELECT process_id, metric_name, snapshot_id, reported_at, gauge.num AS used
FROM reading_rows
WHERE kind = 'gauge' AND suffix(metric_name, 'heap.usage') AND isfinite(gauge.num)
