SELECT process_id, snapshot_id, metric_name AS origin, sample_seq, safe_name AS family_name, family_type,
    safe_name || suffix AS sample_name,
    CASE WHEN level IS NULL THEN [] ELSE [{'name': 'quantile', 'value': level}] END AS labels,
    CASE
        WHEN level IS NOT NULL THEN quantiles[sample_seq + 1] / if(kind = 'timer', 1e9, 1)
        WHEN kind = 'gauge' THEN gauge_value
        ELSE metric_count
    END AS sample_value
FROM reading_rows
JOIN sample_slots USING (kind)
WHERE sample_value IS NOT NULL
