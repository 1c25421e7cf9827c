SELECT job, f.group_key, family_name, f.push_id, count(*) AS missed_pushes,
    (epoch_us(max(p.pushed_at)) - epoch_us(f.pushed_at)) / 1e6 AS age_seconds
FROM family_versions f
JOIN push_rows p USING (job, entries)
WHERE valid_to IS NULL AND p.accepted AND (p.pushed_at, p.push_id) > (f.pushed_at, f.push_id)
GROUP BY job, f.group_key, family_name, f.push_id, f.pushed_at
