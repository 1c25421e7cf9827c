SELECT job, group_key, family_name, push_id, version, family_type, sample_count, pushed_at AS valid_from, valid_to
FROM family_versions
