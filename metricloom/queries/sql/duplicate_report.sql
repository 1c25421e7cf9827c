SELECT process_id, snapshot_id, family_name, family_type, max(place) AS instance_count,
    arg_min(collector_seq, place) AS kept_collector_seq, arg_min(origin, place) AS kept_origin,
    count(*) FILTER (place > 1) AS dropped_samples
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY process_id, snapshot_id, family_name, family_type ORDER BY collector_seq DESC, origin DESC
    ) AS place
    FROM sample_rows
)
GROUP BY ALL
HAVING max(place) > 1
