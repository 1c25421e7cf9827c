SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    sample_labels, sample_value, timestamp_ms, job, group_key
FROM exported
