-- Every version of each file's records, with the arrivals between which it held.
WITH arrivals AS (
  SELECT *, row_number() OVER w AS n, lead(arrival_id) OVER w AS next_id, lead(arrived_at) OVER w AS next_at
  FROM (SELECT DISTINCT * FROM impact_feed_arrivals)
  WINDOW w AS (PARTITION BY file_name ORDER BY arrived_at NULLS FIRST, arrival_id NULLS FIRST)
),
valid AS (SELECT * FROM arrivals WHERE CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
    END),
elements AS (SELECT file_name, n, unnest(json_extract(body, '$[*]')) AS e FROM valid),
versions AS (
  SELECT DISTINCT file_name, n,
         json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.recclass') AS recclass, json_extract_string(e, '$.mass') AS mass,
         json_extract_string(e, '$.fall') AS fall, json_extract_string(e, '$.year') AS year,
         json_extract_string(e, '$.reclat') AS reclat, json_extract_string(e, '$.reclong') AS reclong,
         json_extract_string(e, '$.geolocation.type') AS geo_type,
         CAST(json_extract(e, '$.geolocation.coordinates') AS DOUBLE[]) AS coordinates
  FROM elements
),
-- A version begins where the file's arrival before does not hold it, and ends where the next does not.
begins AS (
  SELECT v.* FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions p WHERE p.n = v.n - 1
      AND (p.file_name, p.id, p.name, p.recclass, p.mass, p.fall, p.year, p.reclat, p.reclong, p.geo_type, p.coordinates)
      IS NOT DISTINCT FROM (v.file_name, v.id, v.name, v.recclass, v.mass, v.fall, v.year, v.reclat, v.reclong, v.geo_type, v.coordinates))
),
ends AS (
  SELECT v.* FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions p WHERE p.n = v.n + 1
      AND (p.file_name, p.id, p.name, p.recclass, p.mass, p.fall, p.year, p.reclat, p.reclong, p.geo_type, p.coordinates)
      IS NOT DISTINCT FROM (v.file_name, v.id, v.name, v.recclass, v.mass, v.fall, v.year, v.reclat, v.reclong, v.geo_type, v.coordinates))
),
spans AS (
  SELECT b.*, min(e.n) AS last_n
  FROM begins b JOIN ends e ON e.n >= b.n
    AND (e.file_name, e.id, e.name, e.recclass, e.mass, e.fall, e.year, e.reclat, e.reclong, e.geo_type, e.coordinates)
    IS NOT DISTINCT FROM (b.file_name, b.id, b.name, b.recclass, b.mass, b.fall, b.year, b.reclat, b.reclong, b.geo_type, b.coordinates)
  GROUP BY ALL
)
SELECT s.file_name, s.id, s.name, s.recclass, s.mass, s.fall, s.year, s.reclat, s.reclong, s.geo_type, s.coordinates,
       f.arrival_id AS from_arrival_id, f.arrived_at AS valid_from, l.next_id AS to_arrival_id, l.next_at AS valid_to
FROM spans s
JOIN arrivals f ON f.file_name IS NOT DISTINCT FROM s.file_name AND f.n = s.n
JOIN arrivals l ON l.file_name IS NOT DISTINCT FROM s.file_name AND l.n = s.last_n
