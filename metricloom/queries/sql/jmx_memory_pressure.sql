SELECT process_id, pool, count(*) AS scope_count, max(used / allowed) AS peak_fill,
    first(snapshot_id ORDER BY used / allowed DESC, snapshot_id) AS peak_snapshot_id,
    arg_max(used / allowed, snapshot_id) AS last_fill
FROM (
    SELECT process_id, snapshot_id, [p[6:] FOR p IN pairs IF prefix(p, 'name=')][1] AS pool,
        arg_max(gauge.num, attr_seq) FILTER (attr_name = 'used') AS used,
        arg_max(gauge.num, attr_seq) FILTER (attr_name = 'max') AS allowed
    FROM beans
    WHERE domain = 'java.lang' AND list_contains(pairs, 'type=MemoryPool')
        AND attr_path = ['Usage'] AND isfinite(gauge.num)
    GROUP BY ALL
)
WHERE pool IS NOT NULL AND used IS NOT NULL AND allowed > 0
GROUP BY ALL
