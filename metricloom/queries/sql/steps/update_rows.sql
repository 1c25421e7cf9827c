-- Distinct updates of the five known kinds, each with the ten-second tick that follows it.
SELECT DISTINCT *,
    coalesce(gauge.num, gauge.flag::INT::DOUBLE) AS gauge_value,
    regexp_replace(metric_name, '^app-[^.]*[.][^.]*[.]', '') AS base_name,
    time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS tick
FROM updates
WHERE kind IN ('counter', 'gauge', 'histogram', 'meter', 'timer')
