SELECT process_id, metric_name, kind,
    CASE
        WHEN kind IN ('counter', 'meter') THEN try_cast(coalesce(sum(amount), 0) AS BIGINT)
        WHEN kind != 'gauge' THEN count(amount)
    END AS metric_count,
    last(gauge_value ORDER BY ts, seq) FILTER (kind = 'gauge') AS gauge_value,
    list(amount ORDER BY amount) FILTER (kind IN ('histogram', 'timer') AND amount IS NOT NULL) AS amounts
FROM update_rows
GROUP BY process_id, metric_name, kind
