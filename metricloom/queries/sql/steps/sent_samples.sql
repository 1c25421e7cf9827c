SELECT * EXCLUDE (item),
    coalesce(item.name, '') AS sample_name,
    array_to_string([concat(l.name, '=', l.value) FOR l IN coalesce(item.labels, [])], ',') AS sample_labels,
    item.value AS sample_value,
    item.timestamp_ms
FROM (
    SELECT * EXCLUDE (family_samples),
        unnest(family_samples) AS item, generate_subscripts(family_samples, 1)::INT - 1 AS sample_pos
    FROM sent_families
)
