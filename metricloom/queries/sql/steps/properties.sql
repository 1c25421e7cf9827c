SELECT process_id, prop_key, arg_max(prop_value, line_no) AS prop_value
FROM sink_properties
WHERE prop_value IS NOT NULL
GROUP BY ALL
