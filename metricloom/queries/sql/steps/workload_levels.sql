-- What executors are clustered by.
SELECT process_id,
    ln(1 + max(metric_count) FILTER (suffix(metric_name, 'tasks.finished')) / max(age)) AS task_level,
    ln(1 + max(metric_count) FILTER (suffix(metric_name, 'shuffle.read-bytes')) / max(age)) AS shuffle_level,
    ln(1 + max(metric_count) FILTER (suffix(metric_name, 'gc.pause-ms')) / max(age)) AS gc_level
FROM (
    SELECT *, epoch(reported_at - started_at) AS age
    FROM readings
    JOIN identities USING (process_id)
    WHERE role = 'executor' AND metric_count >= 0
        AND regexp_matches(metric_name, '(tasks[.]finished|shuffle[.]read-bytes|gc[.]pause-ms)$')
    QUALIFY max(age) OVER (PARTITION BY process_id) > 0
)
GROUP BY process_id
HAVING task_level + shuffle_level + gc_level IS NOT NULL
