SELECT *,
    CASE
        WHEN app_id IS NULL OR executor_id IS NULL THEN 'unknown'
        WHEN executor_id IN ('driver', '<driver>') THEN 'driver'
        ELSE 'executor'
    END AS role,
    replace(
        replace(
            replace(job_namespace, '${spark.app.name}', coalesce(app_name, '${spark.app.name}')),
            '${spark.app.id}', coalesce(app_id, '${spark.app.id}')
        ),
        '${spark.executor.id}', coalesce(executor_id, '${spark.executor.id}')
    ) AS resolved_namespace,
    coalesce(resolved_namespace, CASE WHEN role = 'unknown' THEN 'unknown' ELSE app_id END) AS job,
    coalesce(app_id, '') AS instance,
    coalesce(host, '') AS host_instance
FROM processes
