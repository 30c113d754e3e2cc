-- Brute force: every new record is measured against every known place.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, feed_id DESC) AS delivery
    FROM impact_feed_files
  ) WHERE delivery = 1
),
valid AS (SELECT file_name, body FROM latest WHERE CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
    END),
elements AS (SELECT file_name, unnest(json_extract(body, '$[*]')) AS e FROM valid),
new AS (
  SELECT file_name, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
         TRY_CAST(json_extract_string(e, '$.reclat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(e, '$.reclong') AS DOUBLE) AS lon
  FROM elements
),
known AS (
  SELECT min(id) AS id, TRY_CAST(reclat AS DOUBLE) AS lat, TRY_CAST(reclong AS DOUBLE) AS lon
  FROM impact_records WHERE id IS NOT NULL GROUP BY 2, 3
),
places AS (
  SELECT DISTINCT lat, lon FROM new
  WHERE isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
halved AS (
  SELECT p.lat, p.lon, k.id,
         power(sin(radians(k.lat - p.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(k.lat)) * power(sin(radians(k.lon - p.lon) / 2), 2) AS h
  FROM places p, known k
  WHERE isfinite(k.lat) AND isfinite(k.lon) AND k.lat BETWEEN -90 AND 90 AND k.lon BETWEEN -180 AND 180
),
nearest AS (
  SELECT lat, lon, min({'distance': round(2 * 6371.0 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))), 6), 'id': id}) AS best
  FROM halved GROUP BY lat, lon
)
SELECT new.file_name, new.id, new.name, best.id AS nearest_id, best.distance AS distance
FROM new JOIN nearest USING (lat, lon)
