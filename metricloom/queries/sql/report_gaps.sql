SELECT *, floor((epoch_us(gap_end) - epoch_us(gap_start)) / (1e6 * period_seconds) + 0.5)::BIGINT - 1 AS missed_reports
FROM (
    SELECT process_id, snapshot_id,
        lag(max(reported_at)) OVER (PARTITION BY process_id ORDER BY snapshot_id) AS gap_start,
        max(reported_at) AS gap_end,
        coalesce(max(period_seconds) FILTER (error IS NULL), 10) AS period_seconds
    FROM readings
    LEFT JOIN settings USING (process_id)
    GROUP BY process_id, snapshot_id
)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1.5e6 * period_seconds
