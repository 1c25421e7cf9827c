-- The samples of all three kinds of collector.
SELECT process_id, snapshot_id, 0 AS collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    labels AS own_labels, sample_value, NULL::BIGINT AS timestamp_ms, true AS built_in
FROM renamed
UNION ALL
SELECT process_id, snapshot_id, 1, family_name, attr_seq, family_name, family_type, sample_name,
    labels, sample_value, NULL, true
FROM bean_samples
UNION ALL
SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    labels, sample_value, timestamp_ms, false
FROM sample_rows
