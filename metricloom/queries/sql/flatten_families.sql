SELECT push_id, family_pos, sample_pos, job, pushed_at, family_name, family_type, sample_name, sample_labels,
    sample_value, help, timestamp_ms
FROM sent_samples
