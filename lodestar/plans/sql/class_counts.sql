-- Records per raw class code, largest first.
SELECT recclass, CAST(count(*) AS BIGINT) AS count
FROM impact_records
GROUP BY recclass
ORDER BY count(*) DESC, recclass NULLS FIRST
