SELECT r.entry_id, r.process_id,
    count(*) FILTER (d.kind = 'registry') AS registry_total,
    count(*) FILTER (d.kind != 'registry') AS metric_total,
    7 * count(*) FILTER (d.kind IN ('histogram', 'timer')) + count(*) FILTER (d.kind IN ('counter', 'gauge', 'meter'))
        AS sample_total,
    coalesce(max(d.depth - len(r.ancestors)), 0)::INT AS height
FROM mounted r
LEFT JOIN (SELECT kind, len(ancestors) AS depth, unnest(ancestors) AS ancestor FROM mounted) d ON ancestor = r.entry_id
WHERE r.kind = 'registry'
GROUP BY ALL
