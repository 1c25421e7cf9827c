SELECT process_id, snapshot_id, max(reported_at) AS reported_at,
    epoch_ms(max(reported_at) FILTER (source = 'registry')) AS registry_ms,
    epoch_ms(max(reported_at) FILTER (source = 'jmx')) AS jmx_ms
FROM (
    SELECT process_id, snapshot_id, reported_at, 'registry' AS source FROM readings
    UNION ALL SELECT process_id, snapshot_id, reported_at, 'jmx' FROM jmx_attributes
    UNION ALL SELECT process_id, snapshot_id, reported_at, 'own' FROM samples
)
GROUP BY ALL
