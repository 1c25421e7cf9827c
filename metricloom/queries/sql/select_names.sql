SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    sample_labels, sample_value
FROM sample_rows
WHERE sample_name IN ('pool_wait_count', 'pool_idle', 'cache_fill_ratio', 'tenant_rows_total', 'web_requests')
QUALIFY rank() OVER (
    PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
) = 1
