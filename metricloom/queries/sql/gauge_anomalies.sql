SELECT process_id, snapshot_id, metric_name, gauge_value, baseline,
    1.4826 * quantile_disc(abs(gauge_value - baseline), 0.5) OVER (PARTITION BY process_id, metric_name) AS spread,
    (gauge_value - baseline) / spread AS score
FROM (
    SELECT *, quantile_disc(gauge_value, 0.5) OVER series AS baseline
    FROM reading_rows
    WHERE kind = 'gauge' AND isfinite(gauge.num)
    WINDOW series AS (PARTITION BY process_id, metric_name)
    QUALIFY count(*) OVER series >= 8
)
QUALIFY spread > 0 AND abs(score) > 5
