-- Both specs of every process, with their status and the last entry of each name.
SELECT process_id, spec_kind, status,
    CASE WHEN status = 'ok' THEN
        list_filter(parsed, lambda e, i: NOT list_contains([later.name FOR later IN parsed[i + 1:]], e.name))
    END AS entries
FROM (
    SELECT *,
        CASE WHEN rtrim(spec, ',') = '' THEN [] ELSE string_split(rtrim(spec, ','), ',') END AS pieces,
        CASE
            WHEN spec IS NULL THEN 'unset'
            WHEN spec = '' OR list_contains([regexp_full_match(p, '.+\s*=\s*.*') FOR p IN pieces], false) THEN 'invalid'
            ELSE 'ok'
        END AS status,
        [
            {
                'name': regexp_replace(
                    regexp_replace(regexp_extract(p, '^(.+)\s*=\s*(.*)$', 1), '[^A-Za-z0-9_:]', '_', 'g'), '^[0-9]', '_'
                ),
                'value': regexp_extract(p, '^(.+)\s*=\s*(.*)$', 2)
            }
            FOR p IN pieces
        ] AS parsed
    FROM (
        SELECT process_id, 'labels' AS spec_kind, labels_spec AS spec FROM processes
        UNION ALL
        SELECT process_id, 'group_key', group_key_spec FROM processes
    )
)
