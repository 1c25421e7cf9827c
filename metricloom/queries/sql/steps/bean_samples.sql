SELECT process_id, snapshot_id, attr_seq,
    regexp_replace(
        regexp_replace(
            array_to_string(
                [domain, substr(pairs[1], strpos(pairs[1], '=') + 1)] || coalesce(attr_path, []) || [attr_name], '_'
            ),
            '[^A-Za-z0-9:]+', '_', 'g'
        ),
        '^([0-9])', '_\1'
    ) AS family_name,
    'UNKNOWN' AS family_type,
    family_name AS sample_name,
    [
        {
            'name': regexp_replace(
                regexp_replace(split_part(p, '=', 1), '[^A-Za-z0-9:]+', '_', 'g'), '^([0-9])', '_\1'
            ),
            'value': substr(p, strpos(p, '=') + 1)
        }
        FOR p IN pairs[2:]
    ] AS labels,
    gauge_value AS sample_value,
    coalesce(nullif(description, ''), attr_name) AS help
FROM beans
WHERE gauge_value IS NOT NULL
