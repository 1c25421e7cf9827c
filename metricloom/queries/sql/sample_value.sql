SELECT probe_id, s.origin IS NOT NULL AS found, collector_seq, sample_value
FROM (
    SELECT *,
        [{'name': coalesce(l.name, ''), 'value': coalesce(l.value, '')} FOR l IN coalesce(sample_labels, [])] AS labels
    FROM probes
)
LEFT JOIN sample_rows s USING (process_id, snapshot_id, sample_name, labels)
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY collector_seq, origin, sample_seq) = 1
