-- Job, keys and extra labels of every process that exports, listed or not.
SELECT *,
    array_to_string([e.name || '=' || e.value FOR e IN key_entries], ',') AS group_key,
    array_to_string([e.name || '=' || e.value FOR e IN host_entries], ',') AS host_group_key
FROM (
    SELECT process_id, job, own.entries AS key_entries, by_host.entries AS host_entries,
        coalesce(l.entries, []) AS extra
    FROM identities
    JOIN key_choices own USING (process_id)
    JOIN key_choices by_host USING (process_id)
    JOIN specs l USING (process_id)
    WHERE own.way = 'configured' AND by_host.way = 'configured_host' AND l.spec_kind = 'labels'
    UNION ALL
    SELECT process_id, 'unknown', [{'name': 'role', 'value': 'unknown'}], [{'name': 'role', 'value': 'unknown'}], []
    FROM (
        SELECT process_id FROM readings UNION SELECT process_id FROM updates
        UNION SELECT process_id FROM jmx_attributes UNION SELECT process_id FROM samples
        EXCEPT SELECT process_id FROM processes
    )
)
