SELECT process_id, snapshot_id, origin, sample_seq, family_name, family_type, sample_name,
    array_to_string([l.name || '=' || l.value FOR l IN labels || coalesce(entries, [])], ',') AS sample_labels,
    sample_value, 'Generated from Dropwizard metric import' AS help, registry_ms AS timestamp_ms
FROM renamed
JOIN report_times USING (process_id, snapshot_id)
LEFT JOIN (SELECT * FROM specs WHERE spec_kind = 'labels') USING (process_id)
WHERE status IS DISTINCT FROM 'invalid'
