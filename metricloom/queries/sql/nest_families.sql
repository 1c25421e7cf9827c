SELECT process_id, snapshot_id, collector_seq, origin, family_name, family_type,
    first(help ORDER BY sample_seq) AS help,
    count(*)::INT AS sample_count,
    list(
        {
            'sample_seq': sample_seq, 'name': sample_name, 'labels': labels, 'value': sample_value,
            'timestamp_ms': timestamp_ms
        }
        ORDER BY sample_seq
    ) AS family_samples
FROM sample_rows
GROUP BY ALL
