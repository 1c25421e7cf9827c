SELECT process_id, snapshot_id, attr_seq, family_name, family_type, sample_name,
    array_to_string([l.name || '=' || l.value FOR l IN labels || extra], ',') AS sample_labels,
    sample_value, job, host_group_key AS group_key
FROM bean_samples
JOIN routes USING (process_id)
