SELECT process_id, origin AS lost_origin, winning_origin, family_name,
    if(safe_name = winning_name, 'sanitising', 'renaming') AS cause,
    count(DISTINCT snapshot_id) AS scope_count,
    min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id
FROM (
    SELECT *, max(origin) OVER rivals AS winning_origin, arg_max(safe_name, origin) OVER rivals AS winning_name
    FROM renamed
    WINDOW rivals AS (PARTITION BY process_id, snapshot_id, family_name, family_type)
)
WHERE origin != winning_origin
GROUP BY ALL
