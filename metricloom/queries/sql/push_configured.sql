SELECT process_id, snapshot_id, 'POST' AS http_method, gateway_url || request_path AS url,
    row_number() OVER (
        PARTITION BY gateway_url, paths.job, list_sort(paths.key_entries) ORDER BY reported_at, process_id, snapshot_id
    ) AS send_order,
    'delivered' AS outcome
FROM (
    SELECT process_id, snapshot_id
    FROM (SELECT *, metric_name AS origin FROM passing_readings)
    JOIN converted USING (process_id, snapshot_id, origin)
    JOIN settings USING (process_id)
    WHERE registry_on
    UNION
    SELECT process_id, snapshot_id FROM bean_samples JOIN settings USING (process_id) WHERE jmx_on
)
JOIN (
    SELECT process_id, snapshot_id, max(reported_at) AS reported_at
    FROM (FROM readings UNION ALL BY NAME FROM jmx_attributes)
    GROUP BY ALL
) USING (process_id, snapshot_id)
JOIN settings USING (process_id)
JOIN routes USING (process_id)
JOIN request_paths paths
    ON paths.job = routes.job AND paths.key_entries = if(host_instance_on, host_entries, routes.key_entries)
WHERE error IS NULL
