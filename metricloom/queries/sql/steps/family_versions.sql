-- The last family of each name in each accepted push, numbered within its group and name.
SELECT *, row_number() OVER versions AS version, lead(pushed_at) OVER versions AS valid_to
FROM (
    SELECT * EXCLUDE (family_samples)
    FROM sent_families
    WHERE accepted
    QUALIFY family_pos = max(family_pos) OVER (PARTITION BY push_id, family_name)
)
WINDOW versions AS (PARTITION BY job, entries, family_name ORDER BY pushed_at, push_id)
