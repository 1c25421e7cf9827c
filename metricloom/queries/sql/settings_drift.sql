WITH given AS (
    SELECT process_id, app_id, setting, coalesce(own_value, '') AS own_value
    FROM (
        SELECT process_id, app_id, COLUMNS('^(period_seconds|gateway_url|.*_on|name_.*)$')::TEXT
        FROM processes
        JOIN settings USING (process_id)
        WHERE error IS NULL AND app_id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (own_value FOR setting IN (* EXCLUDE (process_id, app_id)))
)
SELECT process_id, app_id, setting, own_value,
    first(own_value) OVER most_common AS usual_value, first(votes) OVER most_common AS usual_count
FROM (SELECT *, count(*) OVER (PARTITION BY app_id, setting, own_value) AS votes FROM given)
WINDOW most_common AS (PARTITION BY app_id, setting ORDER BY votes DESC, own_value)
QUALIFY own_value != usual_value AND 2 * usual_count > count(*) OVER (PARTITION BY app_id, setting)
