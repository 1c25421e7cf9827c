SELECT process_id, snapshot_id, collector_seq, origin, sample_seq,
    'fleet_' || family_name AS family_name, family_type, 'fleet_' || sample_name AS sample_name,
    concat_ws(',', nullif(sample_labels, ''), 'was=' || s.sample_name) AS sample_labels,
    sample_value, coalesce(nullif(help, ''), s.family_name) AS help, epoch_us(reported_at) // 1000 AS timestamp_ms
FROM sample_rows s
