SELECT timezone('UTC', ts)::DATE AS update_date, base_name,
    row_number() OVER (PARTITION BY update_date, base_name ORDER BY sum(amount) DESC, process_id)::INT AS place,
    process_id, count(*) AS call_count, sum(amount) / 1e9 AS total_seconds,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY update_date, base_name), 0) AS time_share
FROM update_rows
WHERE kind = 'timer' AND amount >= 0
GROUP BY update_date, base_name, process_id
QUALIFY place <= 10
