SELECT coalesce(app_name, '') AS app_name,
    count(DISTINCT metric_name) AS raw_names,
    count(DISTINCT safe_name) AS safe_names,
    count(DISTINCT regexp_replace(safe_name, '^app_[0-9]+_[0-9]+_+[A-Za-z0-9]+_+(.+)', '\1')) AS new_names,
    count(DISTINCT safe_name) FILTER (NOT regexp_matches(safe_name, '^app_[0-9]+_[0-9]+_+[A-Za-z0-9]+_+(.+)'))
        AS unmatched_names
FROM reading_rows
LEFT JOIN processes USING (process_id)
GROUP BY ALL
