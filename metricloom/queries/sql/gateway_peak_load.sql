WITH senders AS (
    SELECT gateway_url, period_seconds, started_at, coalesce(stopped_at, 'infinity') AS until
    FROM processes
    JOIN settings USING (process_id)
    WHERE error IS NULL AND until > started_at
)
SELECT gateway_url, peak_at, count(*) AS sender_count, round(fsum(86400 / period_seconds), 9) AS pushes_per_day
FROM (SELECT DISTINCT gateway_url, started_at AS peak_at FROM senders)
JOIN senders USING (gateway_url)
WHERE started_at <= peak_at AND peak_at < until
GROUP BY gateway_url, peak_at
QUALIFY row_number() OVER (PARTITION BY gateway_url ORDER BY pushes_per_day DESC, peak_at) = 1
