SELECT * EXCLUDE (fault),
    coalesce(fault, if(
        line_id = max(line_id) OVER (PARTITION BY process_id, snapshot_id, metric_name), 'loaded', 'superseded'
    )) AS status
FROM (
    SELECT line_id, file_name, fault,
        (good ->> 'process_id')::BIGINT AS process_id,
        (good ->> 'snapshot_id')::BIGINT AS snapshot_id,
        timezone('UTC', make_timestamp((good ->> 'reported_ms')::BIGINT * 1000)) AS reported_at,
        good ->> 'metric_name' AS metric_name,
        good ->> 'kind' AS kind,
        (good ->> 'metric_count')::BIGINT AS metric_count,
        (good ->> '$.gauge.num')::DOUBLE AS gauge_num,
        (good ->> '$.gauge.flag')::BOOLEAN AS gauge_flag,
        good ->> '$.gauge.text' AS gauge_text,
        CASE WHEN json_type(good, '$.quantiles') = 'ARRAY' THEN json_array_length(good, '$.quantiles')::INT END
            AS quantile_count
    FROM (
        SELECT *,
            CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc,
            CASE
                WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
                    OR list_bool_or([
                        json_type(doc, f) != 'NULL'
                            AND (json_type(doc, f) NOT LIKE '%BIGINT' OR try_cast(doc ->> f AS BIGINT) IS NULL)
                        FOR f IN ['$.process_id', '$.snapshot_id', '$.reported_ms', '$.metric_count']
                    ])
                    OR abs(try_cast(doc ->> 'reported_ms' AS HUGEINT)) > 9223372036854775
                    OR list_bool_or([
                        json_type(doc, f) NOT IN ('NULL', 'VARCHAR')
                        FOR f IN ['$.metric_name', '$.kind', '$.gauge.text']
                    ])
                    OR json_type(doc, '$.gauge') NOT IN ('NULL', 'OBJECT')
                    OR json_type(doc, '$.gauge.flag') NOT IN ('NULL', 'BOOLEAN')
                    OR json_type(doc, '$.quantiles') NOT IN ('NULL', 'ARRAY')
                    OR NOT list_has_all(
                        ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                        json_type(doc, '$.quantiles[*]') || [json_type(doc, '$.gauge.num')]
                    )
                    THEN 'malformed'
                WHEN list_bool_or([
                    (doc ->> f) IS NULL FOR f IN ['process_id', 'snapshot_id', 'reported_ms', 'metric_name', 'kind']
                ]) THEN 'incomplete'
            END AS fault,
            CASE WHEN fault IS NULL THEN doc END AS good
        FROM reading_lines
    )
)
