SELECT coalesce(app_name, '') AS app_name, count(DISTINCT process_id) AS process_count,
    count(DISTINCT (job, list_sort(entries))) FILTER (way = 'configured') AS configured_groups,
    count(DISTINCT (job, list_sort(entries))) FILTER (way = 'default') AS default_groups,
    count(DISTINCT (job, list_sort(entries))) FILTER (way = 'default_host') AS host_groups,
    count(DISTINCT (job, list_sort(entries))) FILTER (way = 'minimal') AS minimal_groups
FROM identities
JOIN key_choices USING (process_id)
GROUP BY ALL
