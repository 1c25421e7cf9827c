"""Reference DuckDB SQL for validating corpus query results, written for clarity rather than scale."""

BOILERPLATE_REMOVED = r"""
WITH lines AS (
    SELECT doc_id, source, line, line_no, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS split FROM documents)
    )
), judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS removed FROM lines
)
SELECT doc_id, documents.source,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')) AS text,
    count(*) FILTER (removed) AS removed_lines
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source
"""

BOILERPLATE_REMOVED_OUTSIDE_ORIGINALS = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, strlen(text) AS size, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS split FROM documents)
    )
), spread AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS widespread FROM lines
), articles AS (
    SELECT *, 2 * sum(if(widespread, strlen(bare), 0)) OVER (PARTITION BY doc_id) > size AS syndicated FROM spread
), judged AS (
    SELECT *, widespread AND doc_id IS DISTINCT FROM min(doc_id) FILTER (syndicated) OVER (PARTITION BY bare) AS removed
    FROM articles
)
SELECT doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')) AS text,
    count(*) FILTER (removed) AS removed_lines
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
