-- Patterns are judged by DuckDB's dialect here, which agrees with Java's on plain ones.
SELECT *,
    CASE
        WHEN coalesce(period_seconds, 0) < 1 THEN 'bad_period'
        WHEN NOT list_has_all(['true', 'false'], switches) THEN 'bad_switch'
        WHEN NOT regexp_full_match(gateway_url, '(?i)https?://[^\s/:]+(:[0-9]+)?(/\S*)?') THEN 'bad_address'
        WHEN name_regex IS NOT NULL AND (
            try(regexp_matches('', name_regex)) IS NULL
            OR NOT regexp_full_match(coalesce(name_replacement, ''), '([^\\$]|\\.|\$[0-9]|\$\{[0-9]+\})+')
            OR list_max(regexp_extract_all(name_replacement, '\$\{?([0-9]+)', 1)::INT[])
                > len(regexp_extract_all(regexp_replace(name_regex, '\\.|\(\?', '', 'g'), '\('))
        ) THEN 'bad_rename'
        WHEN process_id IN (SELECT process_id FROM specs WHERE status = 'invalid') THEN 'bad_labels'
    END AS error
FROM (
    SELECT process_id,
        CASE WHEN regexp_full_match(coalesce(given['period'], '10'), '[+-]?[0-9]+') THEN (
            try_cast(coalesce(given['period'], '10') AS INT)::HUGEINT * MAP {
                'nanoseconds': 1, 'microseconds': 1000, 'milliseconds': 1000000, 'seconds': 1000000000,
                'minutes': 60000000000, 'hours': 3600000000000, 'days': 86400000000000
            }[lower(coalesce(given['unit'], 'seconds'))] // 1000000000
        )::BIGINT END AS period_seconds,
        coalesce(given['pushgateway-address-protocol'], 'http') || '://'
            || coalesce(given['pushgateway-address'], '127.0.0.1:9091') AS gateway_url,
        [
            lower(coalesce(given['enable-dropwizard-collector'], 'true')),
            lower(coalesce(given['enable-jmx-collector'], 'false')),
            lower(coalesce(given['pushgateway-enable-timestamp'], 'false')),
            lower(coalesce(given['enable-hostname-in-instance'], 'false'))
        ] AS switches,
        switches[1] = 'true' AS registry_on,
        switches[2] = 'true' AS jmx_on,
        switches[3] = 'true' AS timestamp_on,
        switches[4] = 'true' AS host_instance_on,
        given['metrics-name-capture-regex'] AS name_regex,
        given['metrics-name-replacement'] AS name_replacement
    FROM processes
    LEFT JOIN (
        SELECT process_id, map_from_entries(list((prop_key, prop_value))) AS given FROM properties GROUP BY ALL
    ) USING (process_id)
)
