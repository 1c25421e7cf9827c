-- Distinct attributes of well-formed beans, with the domain and the list of properties.
SELECT *
FROM (
    SELECT DISTINCT *,
        coalesce(gauge.num, gauge.flag::INT::DOUBLE) AS gauge_value,
        split_part(object_name, ':', 1) AS domain,
        substr(object_name, strpos(object_name, ':') + 1) AS listed,
        regexp_extract_all(listed, '(?s)[^,=:"]+=("([^"\\]|\\.)*"|[^,=:"]*)') AS pairs
    FROM jmx_attributes
    WHERE contains(object_name, ':')
)
WHERE len(pairs) > 0
    AND array_to_string(pairs, ',') = listed
    AND list_unique([split_part(p, '=', 1) FOR p IN pairs]) = len(pairs)
