-- For every process with valid specs, its group key under each way of choosing one.
SELECT process_id, way,
    CASE
        WHEN role = 'unknown' THEN built_in[:1]
        ELSE [e FOR e IN built_in IF NOT list_contains([o.name FOR o IN own], e.name)] || own
    END AS entries
FROM (
    SELECT process_id, way, role,
        CASE WHEN way = 'minimal' THEN [] WHEN way LIKE 'configured%' THEN k.entries END AS custom,
        coalesce(custom, l.entries, []) AS own,
        [{'name': 'role', 'value': role}]
            || CASE WHEN custom IS NOT NULL THEN [] ELSE [
                {'name': 'app_name', 'value': coalesce(app_name, '')},
                {'name': 'instance', 'value': CASE WHEN way LIKE '%host' THEN host_instance ELSE instance END}
            ] END
            || CASE WHEN role = 'executor' THEN [{'name': 'number', 'value': executor_id}] ELSE [] END AS built_in
    FROM identities
    JOIN specs l USING (process_id)
    JOIN specs k USING (process_id),
        unnest(['configured', 'configured_host', 'default', 'default_host', 'minimal']) ways(way)
    WHERE l.spec_kind = 'labels' AND k.spec_kind = 'group_key' AND 'invalid' NOT IN (l.status, k.status)
)
