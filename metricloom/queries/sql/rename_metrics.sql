SELECT process_id, snapshot_id, collector_seq, origin, sample_seq,
    regexp_replace(family_name, '([0-9]+)', '__\1__', 'g') AS family_name,
    regexp_replace(sample_name, '([0-9]+)', '__\1__', 'g') AS sample_name,
    sample_value,
    regexp_matches(s.family_name || s.sample_name, '[0-9]') AS renamed
FROM sample_rows s
