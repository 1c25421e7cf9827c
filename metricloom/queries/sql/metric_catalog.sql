SELECT base_name, kind, min(reported_at) AS first_seen, max(reported_at) AS last_seen,
    count(*) AS reading_count, count(DISTINCT process_id) AS process_count
FROM reading_rows
GROUP BY ALL
