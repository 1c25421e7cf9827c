-- Every entry that can be reached from the top, with its ancestors and the names on the way.
WITH RECURSIVE reached AS (
    SELECT entry_id, process_id, kind, []::BIGINT[] AS ancestors, [entry_name] AS steps
    FROM registry_entries
    WHERE parent_id IS NULL
    UNION ALL
    SELECT e.entry_id, e.process_id, e.kind, r.ancestors || [r.entry_id], r.steps || [e.entry_name]
    FROM reached r
    JOIN registry_entries e ON e.parent_id = r.entry_id AND e.process_id = r.process_id AND r.kind = 'registry'
)
SELECT * FROM reached
