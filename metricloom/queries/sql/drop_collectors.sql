SELECT s.process_id, s.snapshot_id, s.collector_seq, origin, sample_seq, family_name, sample_name, sample_value
FROM sample_rows s
LEFT JOIN collector_events e
    ON e.process_id = s.process_id AND e.snapshot_id <= s.snapshot_id
    AND (event_kind = 'clear' OR event_kind IN ('register', 'unregister') AND e.collector_seq = s.collector_seq)
GROUP BY ALL
HAVING coalesce(last(event_kind ORDER BY e.snapshot_id, event_id), 'register') = 'register'
