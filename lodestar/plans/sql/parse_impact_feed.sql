-- One row per record of the latest delivery of each file name, when that delivery is valid.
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
elements AS (SELECT file_name, unnest(json_extract(body, '$[*]')) AS e FROM valid)
SELECT file_name,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.recclass') AS recclass, json_extract_string(e, '$.mass') AS mass,
       json_extract_string(e, '$.fall') AS fall, json_extract_string(e, '$.year') AS year,
       json_extract_string(e, '$.reclat') AS reclat, json_extract_string(e, '$.reclong') AS reclong,
       json_extract_string(e, '$.geolocation.type') AS geo_type,
       CAST(json_extract(e, '$.geolocation.coordinates') AS DOUBLE[]) AS coordinates
FROM elements
