SELECT * REPLACE (
    regexp_replace(family_name, '(.*driver_)(.+)', '\2', 'g') AS family_name,
    regexp_replace(sample_name, '(.*driver_)(.+)', '\2', 'g') AS sample_name
), family_name AS safe_name
FROM converted
