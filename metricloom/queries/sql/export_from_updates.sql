SELECT process_id, origin, kind, sample_seq, family_name, family_type, sample_name,
    coalesce(array_to_string(['quantile=' || level] || [l.name || '=' || l.value FOR l IN extra], ','), '')
        AS sample_labels,
    sample_value, job, group_key
FROM (
    SELECT *,
        metric_name AS origin,
        regexp_replace(regexp_replace(metric_name, '[^A-Za-z0-9_:]', '_', 'g'), '^[0-9]', '_') AS safe_name,
        regexp_replace(safe_name, '(.*driver_)(.+)', '\2', 'g') AS family_name,
        regexp_replace(safe_name || suffix, '(.*driver_)(.+)', '\2', 'g') AS sample_name,
        CASE
            WHEN level IS NOT NULL THEN quantiles[sample_seq + 1] / if(kind = 'timer', 1e9, 1)
            WHEN kind = 'gauge' THEN gauge_value
            ELSE metric_count
        END AS sample_value
    FROM current_readings
    JOIN sample_slots USING (kind)
)
JOIN routes USING (process_id)
WHERE sample_value IS NOT NULL
QUALIFY rank() OVER (PARTITION BY process_id, family_name, family_type ORDER BY origin DESC, kind DESC) = 1
