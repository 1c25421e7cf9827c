SELECT file_name, count(*) AS line_count,
    count(*) FILTER (status = 'loaded') AS loaded,
    count(*) FILTER (status = 'superseded') AS superseded,
    count(*) FILTER (status = 'blank') AS blank,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'incomplete') AS incomplete,
    max(reported_at) FILTER (status = 'loaded') AS last_reported_at
FROM judged_lines
GROUP BY ALL
