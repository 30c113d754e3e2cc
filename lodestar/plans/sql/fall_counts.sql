-- Records per raw fall value, largest first.
SELECT fall, CAST(count(*) AS BIGINT) AS count
FROM impact_records
GROUP BY fall
ORDER BY count(*) DESC, fall NULLS FIRST
