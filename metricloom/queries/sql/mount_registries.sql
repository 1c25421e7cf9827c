SELECT entry_id, e.process_id, e.kind, metric_count, len(ancestors)::INT AS depth,
    array_to_string([step FOR step IN steps IF step != ''], '.') AS full_name,
    regexp_replace(regexp_replace(full_name, '[^A-Za-z0-9_:]', '_', 'g'), '^[0-9]', '_') AS family_name
FROM registry_entries e
LEFT JOIN mounted USING (entry_id)
WHERE e.kind != 'registry'
