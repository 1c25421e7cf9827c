-- Distinct readings with their gauge's number and their name without the process prefix.
SELECT DISTINCT *,
    coalesce(gauge.num, gauge.flag::INT::DOUBLE) AS gauge_value,
    regexp_replace(metric_name, '^app-[^.]*[.][^.]*[.]', '') AS base_name,
    regexp_replace(regexp_replace(metric_name, '[^A-Za-z0-9_:]', '_', 'g'), '^[0-9]', '_') AS safe_name
FROM readings
