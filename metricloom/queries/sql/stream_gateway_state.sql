SELECT job, group_key, family_name, family_type, push_id, pushed_at, sample_count, version AS push_count
FROM family_versions
WHERE valid_to IS NULL
