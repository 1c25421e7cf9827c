WITH runs AS (
    SELECT process_id, job, group_key, list_sort(key_entries) AS entries, started_at,
        coalesce(stopped_at, 'infinity') AS until
    FROM processes
    JOIN routes USING (process_id)
    WHERE until > started_at
)
SELECT own.process_id, job, own.group_key, count(*) AS rival_count,
    count(*) FILTER (rival.started_at <= own.started_at) AS rivals_at_start
FROM runs own
JOIN runs rival USING (job, entries)
WHERE own.process_id != rival.process_id AND own.started_at < rival.until AND rival.started_at < own.until
GROUP BY ALL
