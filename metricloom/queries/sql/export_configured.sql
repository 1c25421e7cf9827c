SELECT * EXCLUDE (gateway_url)
FROM configured_samples
QUALIFY rank() OVER (
    PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
) = 1
