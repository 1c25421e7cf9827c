SELECT family_name, process_id, entry.name AS label_name, entry.value AS label_value
FROM (SELECT family_name, process_id, unnest(labels) AS entry FROM sample_rows)
