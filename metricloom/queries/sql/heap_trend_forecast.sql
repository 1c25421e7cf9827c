SELECT *, fitted_last + slope_per_hour / 6 AS forecast, forecast > 1 AS at_risk
FROM (
    SELECT process_id, metric_name, count(*) AS reading_count,
        regr_slope(used, elapsed) AS slope_per_hour,
        regr_intercept(used, elapsed) + regr_slope(used, elapsed) * max(elapsed) AS fitted_last
    FROM (
        SELECT *,
            (epoch_us(reported_at) - epoch_us(min(reported_at) OVER (PARTITION BY process_id, metric_name))) / 3.6e9
                AS elapsed
        FROM heap_points
    )
    GROUP BY ALL
    HAVING count(DISTINCT reported_at) >= 3
)
