SELECT family_name, label_name, count(*) AS entry_count, count(DISTINCT label_value) AS value_count,
    count(DISTINCT process_id) AS process_count,
    first(label_value ORDER BY uses DESC, label_value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(*) OVER (PARTITION BY family_name, label_name, label_value) AS uses FROM label_entries)
GROUP BY ALL
