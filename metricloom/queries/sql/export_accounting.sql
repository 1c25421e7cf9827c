WITH input_rows AS (
    SELECT 'readings' AS source, process_id, snapshot_id, [metric_name] AS row_key,
        if(kind IN ('counter', 'gauge', 'histogram', 'meter', 'timer'), NULL, 'unknown_kind') AS flaw
    FROM readings
    UNION ALL
    SELECT 'jmx_attributes', process_id, snapshot_id, [attr_seq::TEXT],
        if(object_name IN (SELECT object_name FROM beans), NULL, 'malformed_name')
    FROM jmx_attributes
    UNION ALL
    SELECT 'samples', process_id, snapshot_id, [collector_seq::TEXT, origin, sample_seq::TEXT], NULL
    FROM samples
), given AS (
    SELECT if(built_in, ['readings', 'jmx_attributes'][collector_seq + 1], 'samples') AS source,
        process_id, snapshot_id,
        CASE source
            WHEN 'readings' THEN [origin]
            WHEN 'jmx_attributes' THEN [sample_seq::TEXT]
            ELSE [collector_seq::TEXT, origin, sample_seq::TEXT]
        END AS row_key,
        count(*) AS given_samples, bool_or(kept) AS kept
    FROM collected
    LEFT JOIN (SELECT process_id, snapshot_id, collector_seq, origin, sample_seq, built_in, true AS kept FROM exported)
        USING (process_id, snapshot_id, collector_seq, origin, sample_seq, built_in)
    GROUP BY ALL
), fates AS (
    SELECT coalesce(job, 'unknown') AS job, source, process_id, given_samples,
        CASE
            WHEN row_number() OVER (PARTITION BY source, process_id, snapshot_id, row_key) > 1 THEN 'repeat'
            WHEN process_id IN (SELECT process_id FROM specs WHERE status = 'invalid') THEN 'invalid_spec'
            WHEN flaw IS NOT NULL THEN flaw
            WHEN given_samples IS NULL THEN 'no_value'
            WHEN kept THEN 'exported'
            ELSE 'displaced'
        END AS fate
    FROM input_rows
    LEFT JOIN given USING (source, process_id, snapshot_id, row_key)
    LEFT JOIN identities USING (process_id)
)
SELECT job, source, fate, count(*) AS row_count, count(DISTINCT process_id) AS process_count,
    sum(if(fate IN ('exported', 'displaced'), given_samples, 0))::BIGINT AS sample_count
FROM fates
GROUP BY ALL
