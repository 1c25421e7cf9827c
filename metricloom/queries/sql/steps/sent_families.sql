SELECT * EXCLUDE (family),
    coalesce(family.name, '') AS family_name,
    family.type AS family_type,
    family.help,
    family.samples AS family_samples,
    coalesce(len(family.samples), 0) AS sample_count
FROM (
    SELECT * EXCLUDE (families), unnest(families) AS family, generate_subscripts(families, 1)::INT - 1 AS family_pos
    FROM push_rows
)
