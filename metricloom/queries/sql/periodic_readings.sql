WITH reports AS (
    SELECT process_id, tick, row_number() OVER (PARTITION BY process_id ORDER BY tick) AS snapshot_id
    FROM (SELECT DISTINCT process_id, tick FROM update_rows)
), states AS (
    SELECT process_id, metric_name, kind, tick,
        CASE
            WHEN kind IN ('counter', 'meter') THEN try_cast(sum(coalesce(amount, 0)) OVER so_far AS BIGINT)
            WHEN kind != 'gauge' THEN count(amount) OVER so_far
        END AS metric_count,
        CASE WHEN kind = 'gauge' THEN gauge_value END AS gauge_value
    FROM update_rows
    WINDOW so_far AS (PARTITION BY process_id, metric_name, kind ORDER BY ts, seq)
    QUALIFY lead(tick) OVER so_far IS DISTINCT FROM tick
)
SELECT process_id, snapshot_id, reports.tick AS reported_at, metric_name, kind, metric_count, gauge_value
FROM reports
JOIN (SELECT DISTINCT process_id, metric_name, kind FROM update_rows) USING (process_id)
ASOF JOIN states USING (process_id, metric_name, kind, tick)
