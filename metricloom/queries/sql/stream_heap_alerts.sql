SELECT process_id, metric_name, min(snapshot_id) AS first_snapshot_id,
    list(reported_at ORDER BY snapshot_id)[3] AS fired_at, last(next_at ORDER BY snapshot_id) AS resolved_at,
    count(*) AS reading_count, max(used) AS peak
FROM (
    SELECT *, count(*) FILTER (used <= 0.9) OVER in_order AS lows, lead(reported_at) OVER in_order AS next_at
    FROM heap_points
    WINDOW in_order AS (PARTITION BY process_id, metric_name ORDER BY snapshot_id)
)
WHERE used > 0.9
GROUP BY process_id, metric_name, lows
HAVING count(*) >= 3
