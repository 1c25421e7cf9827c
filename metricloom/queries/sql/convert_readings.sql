SELECT process_id, snapshot_id, origin, sample_seq, family_name, family_type, sample_name,
    array_to_string([l.name || '=' || l.value FOR l IN labels], ',') AS sample_labels, sample_value
FROM converted
