SELECT process_id, every.error, valid.period_seconds, valid.gateway_url, valid.registry_on, valid.jmx_on,
    valid.timestamp_on, valid.host_instance_on, valid.name_regex, valid.name_replacement
FROM settings every
LEFT JOIN (SELECT * FROM settings WHERE error IS NULL) valid USING (process_id)
