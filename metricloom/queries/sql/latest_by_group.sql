SELECT job, group_key, push_id, sample_pos, family_name, family_type, sample_name, sample_labels, sample_value,
    help, timestamp_ms
FROM sent_samples
SEMI JOIN (SELECT * FROM family_versions WHERE valid_to IS NULL) USING (push_id, family_pos)
