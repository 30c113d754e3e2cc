-- Records whose every value can be trusted, as typed columns, equal rows once.
WITH read AS (
  SELECT *,
         CASE WHEN regexp_full_match(mass, '[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(mass, E' \t\n\x0B\f\r') AS DOUBLE) END AS m,
         CASE WHEN regexp_full_match(reclat, '[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(reclat, E' \t\n\x0B\f\r') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(reclong, '[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim(reclong, E' \t\n\x0B\f\r') AS DOUBLE) END AS lon,
         lower(trim(fall)) AS f, geolocation.coordinates AS point
  FROM impact_records
)
SELECT DISTINCT id, name, recclass, m AS mass, CASE f WHEN 'fell' THEN 'Fell' WHEN 'found' THEN 'Found' END AS fall,
       CAST(left(year, 4) AS INTEGER) AS year, lat AS reclat, lon AS reclong
FROM read
WHERE (mass IS NULL OR isfinite(m))
  AND (reclat IS NULL OR lat BETWEEN -90 AND 90)
  AND (reclong IS NULL OR lon BETWEEN -180 AND 180)
  AND (fall IS NULL OR f IN ('fell', 'found'))
  AND (year IS NULL OR regexp_full_match(year, '[0-9]{4}(-.*)?', 's'))
  AND NOT coalesce(abs(lat - point[2]) > 0.1 AND lon IS NOT NULL AND point[1] IS NOT NULL, false)
  AND NOT coalesce(abs(lon - point[1]) > 0.1 AND lat IS NOT NULL AND point[2] IS NOT NULL, false)
