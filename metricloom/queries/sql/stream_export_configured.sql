SELECT *
FROM configured_samples
WHERE collector_seq = 1
    OR (process_id, snapshot_id, origin) IN (SELECT (process_id, snapshot_id, metric_name) FROM passing_readings)
QUALIFY rank() OVER (
    PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
) = 1
