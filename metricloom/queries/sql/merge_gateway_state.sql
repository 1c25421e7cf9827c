SELECT logged_date, job,
    count(*) FILTER (stored IS NULL) AS inserted,
    count(*) FILTER (offered > stored) AS replaced,
    count(*) FILTER (offered < stored) AS ignored,
    (sum(count(*) FILTER (stored IS NULL)) OVER (PARTITION BY job ORDER BY logged_date))::BIGINT AS stored_families
FROM (
    SELECT timezone('UTC', logged_at)::DATE AS logged_date, job, max(version) AS offered,
        max(max(version)) OVER (
            PARTITION BY job, entries, family_name ORDER BY logged_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stored
    FROM family_versions
    GROUP BY logged_date, job, entries, family_name
)
GROUP BY logged_date, job
