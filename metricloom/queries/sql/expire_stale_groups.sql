SELECT min(push_id) AS first_push_id, job, group_key, max(pushed_at) AS last_pushed_at,
    count(DISTINCT family_name) AS family_count,
    max(pushed_at) < (SELECT max(pushed_at) FROM push_rows WHERE accepted) - INTERVAL 24 HOUR AS expired
FROM push_rows
LEFT JOIN (SELECT push_id, family_name FROM family_versions) USING (push_id)
WHERE accepted
GROUP BY job, entries, group_key
