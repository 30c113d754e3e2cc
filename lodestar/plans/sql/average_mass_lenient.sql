-- Mean mass, skipping mass text that is not a decimal or scientific literal.
SELECT avg(CASE WHEN regexp_full_match(mass, '[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CAST(regexp_replace(mass, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS avg_mass
FROM impact_records
