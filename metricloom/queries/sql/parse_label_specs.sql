SELECT process_id, spec_kind, status,
    array_to_string([e.name || '=' || e.value FOR e IN s.entries], ',') AS entries, len(s.entries)::INT AS entry_count
FROM specs s
