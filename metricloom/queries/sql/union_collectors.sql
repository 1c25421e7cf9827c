SELECT * EXCLUDE (own_labels, sample_value, timestamp_ms, built_in),
    array_to_string([l.name || '=' || l.value FOR l IN own_labels], ',') AS sample_labels, sample_value
FROM collected
