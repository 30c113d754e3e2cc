-- Per raw class code: all records, records whose mass text is a decimal or
-- scientific literal, and the mean and maximum of those masses.
WITH masses AS (
  SELECT recclass,
         CASE WHEN regexp_full_match(mass, '[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*')
              THEN CAST(regexp_replace(mass, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END AS value
  FROM impact_records
)
SELECT recclass,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(value) AS BIGINT) AS n_with_mass,
       avg(value) AS avg_mass,
       max(value) AS max_mass
FROM masses
GROUP BY recclass
ORDER BY count(*) DESC, recclass NULLS FIRST
