-- All collected samples, deduplicated and routed.
SELECT * EXCLUDE (own_labels),
    own_labels || CASE WHEN built_in THEN extra ELSE [] END AS labels,
    array_to_string([l.name || '=' || l.value FOR l IN labels], ',') AS sample_labels
FROM collected
JOIN routes USING (process_id)
QUALIFY rank() OVER (
    PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
) = 1
