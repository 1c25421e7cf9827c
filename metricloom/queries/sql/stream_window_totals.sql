SELECT coalesce(app_name, '') AS app_name, base_name, kind, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
    count(*) AS update_count, try_cast(sum(amount) AS BIGINT) AS amount_sum, max(amount) AS amount_max
FROM update_rows
LEFT JOIN processes USING (process_id)
WHERE kind != 'gauge' AND amount IS NOT NULL
GROUP BY ALL
