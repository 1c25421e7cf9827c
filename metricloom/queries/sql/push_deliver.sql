SELECT process_id, snapshot_id, http_method, 'http://127.0.0.1:9091' || request_path AS url,
    row_number() OVER (PARTITION BY job, list_sort(key_entries) ORDER BY reported_at, process_id, snapshot_id)
        AS send_order,
    if(job = 'unknown', 'failed', 'delivered') AS outcome
FROM requests
JOIN report_times USING (process_id, snapshot_id)
