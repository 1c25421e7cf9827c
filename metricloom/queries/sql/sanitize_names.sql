SELECT metric_name,
    regexp_replace(regexp_replace(metric_name, '[^A-Za-z0-9_:]', '_', 'g'), '^[0-9]', '_') AS safe_name,
    count(*) OVER (PARTITION BY safe_name) AS variant_count
FROM (SELECT metric_name FROM readings UNION SELECT metric_name FROM updates)
