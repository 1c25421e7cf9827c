WITH served AS (
    SELECT job, group_key, family_name, push_id, coalesce(family_type, 'UNKNOWN') AS family_type
    FROM family_versions
    WHERE valid_to IS NULL
)
SELECT *
FROM served
JOIN (
    SELECT family_name, family_type AS usual_type, count(*) AS usual_count
    FROM served
    GROUP BY family_name, family_type
    QUALIFY row_number() OVER (PARTITION BY family_name ORDER BY count(*) DESC, family_type) = 1
) USING (family_name)
WHERE family_type != usual_type
