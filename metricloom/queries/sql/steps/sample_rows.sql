-- Distinct samples, with their labels as a list without nulls and as text.
SELECT DISTINCT * EXCLUDE (sample_labels),
    [{'name': coalesce(l.name, ''), 'value': coalesce(l.value, '')} FOR l IN coalesce(sample_labels, [])] AS labels,
    array_to_string([concat(l.name, '=', l.value) FOR l IN coalesce(sample_labels, [])], ',') AS sample_labels
FROM samples
