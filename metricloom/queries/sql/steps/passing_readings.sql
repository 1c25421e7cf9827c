SELECT process_id, snapshot_id, metric_name, kind,
    array_to_string([o.key || '=' || o.value FOR o IN map_entries(given) IF o.key != 'class'], ',') AS filter_options
FROM reading_rows
LEFT JOIN (
    SELECT process_id, map_from_entries(list((prop_key[16:], prop_value) ORDER BY prop_key)) AS given
    FROM properties
    WHERE regexp_full_match(prop_key, 'metrics-filter-[a-zA-Z][a-zA-Z0-9-]*')
    GROUP BY process_id
    HAVING bool_or(prop_key = 'metrics-filter-class')
) USING (process_id)
WHERE coalesce(contains(metric_name, given['contains']), true)
    AND coalesce(list_contains(string_split(given['kinds'], ','), kind), true)
