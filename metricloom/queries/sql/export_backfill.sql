SELECT timezone('UTC', reported_at)::DATE AS report_date, job,
    count(DISTINCT process_id) AS process_count,
    count(DISTINCT (process_id, snapshot_id)) AS scope_count,
    count(DISTINCT (process_id, snapshot_id, family_name, family_type)) AS family_count,
    count(*) AS sample_count
FROM exported
JOIN report_times USING (process_id, snapshot_id)
GROUP BY ALL
