-- The samples that each process collects under its own settings, before deduplication.
SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    array_to_string([l.name || '=' || l.value FOR l IN labels || extra], ',') AS sample_labels,
    sample_value,
    CASE WHEN timestamp_on THEN greatest(registry_ms, jmx_ms) END AS timestamp_ms,
    job,
    if(host_instance_on, host_group_key, group_key) AS group_key,
    gateway_url
FROM (
    SELECT process_id, snapshot_id, 0 AS collector_seq, origin, sample_seq,
        coalesce(regexp_replace(family_name, pattern, replacement, 'g'), family_name) AS family_name,
        family_type,
        coalesce(regexp_replace(sample_name, pattern, replacement, 'g'), sample_name) AS sample_name,
        labels, sample_value
    FROM converted
    JOIN (
        SELECT process_id,
            CASE WHEN error IS NULL THEN name_regex END AS pattern,
            regexp_replace(name_replacement, '\$\{?([0-9])\}?', '\\\1', 'g') AS replacement
        FROM settings
        WHERE registry_on
    ) USING (process_id)
    UNION ALL
    SELECT process_id, snapshot_id, 1, family_name, attr_seq, family_name, family_type, sample_name,
        labels, sample_value
    FROM bean_samples
    JOIN settings USING (process_id)
    WHERE jmx_on
)
JOIN settings USING (process_id)
JOIN routes USING (process_id)
JOIN report_times USING (process_id, snapshot_id)
WHERE error IS NULL
