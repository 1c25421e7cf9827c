WITH hours AS (
    SELECT DISTINCT job, time_bucket(INTERVAL 1 HOUR, pushed_at) AS hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
    FROM push_rows
    WHERE accepted
), births AS (
    SELECT job, min(pushed_at) AS born FROM push_rows WHERE accepted GROUP BY job, entries
), served AS (
    SELECT job, hour_start, count(*) AS family_count, sum(sample_count)::BIGINT AS sample_count
    FROM hours
    JOIN family_versions USING (job)
    WHERE pushed_at < hour_end AND coalesce(valid_to >= hour_end, true)
    GROUP BY ALL
)
SELECT job, hour_start, count(*) FILTER (born >= hour_start) AS new_groups, count(*) AS group_count,
    coalesce(family_count, 0) AS family_count, coalesce(sample_count, 0) AS sample_count
FROM hours
JOIN births USING (job)
LEFT JOIN served USING (job, hour_start)
WHERE born < hour_end
GROUP BY ALL
