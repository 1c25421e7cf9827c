SELECT process_id, role, job, if(group_key_spec IS NULL, 'default', 'custom') AS key_source, group_key, host_group_key
FROM identities
JOIN routes USING (process_id, job)
