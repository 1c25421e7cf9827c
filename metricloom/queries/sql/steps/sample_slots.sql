-- The samples that each kind of metric has.
SELECT *
FROM (
    VALUES ('counter', 'GAUGE', 0, '', NULL), ('gauge', 'GAUGE', 0, '', NULL), ('meter', 'COUNTER', 0, '_total', NULL)
) slots(kind, family_type, sample_seq, suffix, level)
UNION ALL
SELECT kind, 'SUMMARY', seq::INT, if(seq = 6, '_count', ''), ['0.5', '0.75', '0.95', '0.98', '0.99', '0.999'][seq + 1]
FROM unnest(['histogram', 'timer']) kinds(kind), range(7) positions(seq)
