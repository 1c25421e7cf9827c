SELECT process_id, snapshot_id, attr_seq, object_name, attr_name, gauge_value
FROM beans
WHERE domain = 'java.lang' AND list_contains(pairs, 'type=MemoryPool')
    OR prefix(domain, 'relay.')
    OR domain = 'store.db' AND list_sort(pairs) = ['tier=hot', 'type=Cache']
