-- The path of every job and key that a process may push to.
SELECT job, key_entries,
    '/metrics' || array_to_string([
        '/' || e.name || CASE
            WHEN e.value = '' THEN '@base64/='
            WHEN contains(e.value, '/') THEN '@base64/' || translate(base64(encode(e.value)), '+/', '-_')
            ELSE '/' || replace(replace(replace(url_encode(e.value), '%20', '+'), '%2A', '*'), '~', '%7E')
        END
        FOR e IN [{'name': 'job', 'value': job}] || key_entries
    ], '') AS request_path
FROM (SELECT job, key_entries FROM routes UNION SELECT job, host_entries FROM routes)
