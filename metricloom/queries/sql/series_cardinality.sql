SELECT coalesce(job, 'unknown') AS job, family_name,
    count(DISTINCT (process_id, sample_name, list_sort(labels))) AS series_count,
    count(DISTINCT process_id) AS process_count, count(*) AS sample_count, max(in_scope) AS peak_scope_series
FROM sample_rows
JOIN (
    SELECT process_id, snapshot_id, family_name, count(DISTINCT (sample_name, list_sort(labels))) AS in_scope
    FROM sample_rows
    GROUP BY ALL
) USING (process_id, snapshot_id, family_name)
LEFT JOIN identities USING (process_id)
GROUP BY ALL
