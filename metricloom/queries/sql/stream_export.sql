SELECT process_id, snapshot_id, origin, sample_seq, family_name, family_type, sample_name,
    array_to_string([l.name || '=' || l.value FOR l IN labels || extra], ',') AS sample_labels,
    sample_value, job, group_key
FROM renamed
JOIN routes USING (process_id)
QUALIFY origin = max(origin) OVER (PARTITION BY process_id, snapshot_id, family_name, family_type)
