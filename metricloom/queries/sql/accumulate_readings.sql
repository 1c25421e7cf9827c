SELECT * EXCLUDE (quantiles),
    quantiles[1] AS p50, quantiles[2] AS p75, quantiles[3] AS p95,
    quantiles[4] AS p98, quantiles[5] AS p99, quantiles[6] AS p999
FROM current_readings
