-- File names whose latest delivered body is not exactly one JSON array of objects.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, feed_id DESC) AS delivery
    FROM impact_feed_files
  ) WHERE delivery = 1
)
SELECT file_name
FROM latest
WHERE NOT CASE WHEN NOT coalesce(json_valid(body), false) THEN false
               WHEN json_type(body) <> 'ARRAY' THEN false
               ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
          END
