SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, family_name, family_type, sample_name,
    array_to_string(
        [l.name || '=' || l.value FOR l IN own_labels] || if(built_in, ['env=prod', 'cost_centre=41'], []), ','
    ) AS sample_labels,
    sample_value, timestamp_ms,
    coalesce(job, 'unknown') AS job,
    CASE role
        WHEN 'driver' THEN 'role=driver,cluster=north,tier=batch'
        WHEN 'executor' THEN 'role=executor,number=' || executor_id || ',cluster=north,tier=batch'
        ELSE 'role=unknown'
    END AS group_key
FROM collected
LEFT JOIN identities USING (process_id)
WHERE NOT built_in OR collector_seq = 1 OR regexp_full_match(origin, '(.*[.])?(heap|tasks|shuffle|cache)[.][a-z-]+')
QUALIFY rank() OVER (
    PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
) = 1
