SELECT process_id, snapshot_id, metric_name,
    metric_count < earlier_count AS was_reset,
    if(was_reset, metric_count, try_cast(metric_count::HUGEINT - earlier_count AS BIGINT)) AS increase,
    (epoch_us(reported_at) - epoch_us(earlier_at)) / 1e6 AS elapsed_seconds,
    CASE WHEN elapsed_seconds > 0 THEN increase / elapsed_seconds END AS rate
FROM (
    SELECT *, lag(metric_count) OVER in_order AS earlier_count, lag(reported_at) OVER in_order AS earlier_at
    FROM reading_rows
    WHERE kind = 'meter' AND metric_count IS NOT NULL
    WINDOW in_order AS (PARTITION BY process_id, metric_name ORDER BY snapshot_id)
)
WHERE earlier_count IS NOT NULL
