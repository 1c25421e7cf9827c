SELECT bucket_seconds, process_id, metric_name, time_bucket(to_seconds(bucket_seconds), reported_at) AS bucket_start,
    count(*) AS reading_count, min(gauge_value) AS min_value, max(gauge_value) AS max_value,
    avg(gauge_value) AS mean_value, last(gauge_value ORDER BY reported_at, snapshot_id) AS latest_value
FROM reading_rows, unnest([300, 3600]) lengths(bucket_seconds)
WHERE kind = 'gauge' AND isfinite(gauge_value)
GROUP BY ALL
