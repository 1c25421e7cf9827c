-- Distinct pushes. `entries` is the sorted key, which together with the job identifies the group.
SELECT push_id, pushed_at, logged_at, job, http_status, families, entries,
    coalesce(http_status BETWEEN 200 AND 299, false) AS accepted,
    array_to_string([e.name || '=' || e.value FOR e IN entries], ',') AS group_key
FROM (
    SELECT DISTINCT ON (push_id) *,
        list_sort([{'name': coalesce(e.name, ''), 'value': coalesce(e.value, '')} FOR e IN coalesce(group_key, [])])
            AS entries
    FROM pushes
)
