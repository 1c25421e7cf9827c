SELECT label_name, label_value, (sum(count(*)) OVER (PARTITION BY label_name))::BIGINT AS label_total,
    count(*) AS entry_estimate
FROM label_entries
GROUP BY label_name, label_value
QUALIFY 100 * count(*) >= label_total
