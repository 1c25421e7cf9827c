SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, sample_name, problem
FROM (
    SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, sample_name,
        NOT regexp_full_match(sample_name, '[A-Za-z_:][A-Za-z0-9_:]*') AS bad_name,
        list_bool_or([prefix(l.name, '__') OR NOT regexp_full_match(l.name, '[A-Za-z_][A-Za-z0-9_]*') FOR l IN labels])
            AS bad_label,
        list_unique([l.name FOR l IN labels]) < len(labels) AS repeated_label,
        list_bool_or([list_contains([e.name FOR e IN key_entries], l.name) AND l NOT IN key_entries FOR l IN labels])
            AS key_clash,
        count(*) OVER (PARTITION BY process_id, snapshot_id, sample_name, list_sort(labels)) > 1 AS duplicate_series,
        count(DISTINCT family_type) OVER (PARTITION BY process_id, snapshot_id, family_name) > 1 AS type_clash
    FROM exported
)
UNPIVOT (found FOR problem IN (bad_name, bad_label, repeated_label, key_clash, duplicate_series, type_clash))
WHERE found
