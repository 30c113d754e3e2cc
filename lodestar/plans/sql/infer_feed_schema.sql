-- Leaf paths of all valid latest record objects with their merged JSON types.
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, feed_id DESC) AS delivery
    FROM impact_feed_files
  ) WHERE delivery = 1
),
valid AS (SELECT body FROM latest WHERE CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
    END),
elements AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM valid),
merged AS (SELECT json_group_structure(e) AS s FROM elements),
walk(path, t) AS (
  SELECT k, json_extract(s, '$."' || k || '"') FROM merged, unnest(json_keys(s)) AS u(k)
  UNION ALL
  SELECT path || '.' || k, json_extract(t, '$."' || k || '"') FROM walk, unnest(json_keys(t)) AS u(k)
  WHERE json_type(t) = 'OBJECT'
),
leaves AS (SELECT path, t FROM walk WHERE json_type(t) <> 'OBJECT'),
named AS (
  SELECT path,
         CASE WHEN json_type(t) = 'ARRAY' THEN t ->> 0 ELSE t ->> '$' END AS base,
         json_type(t) = 'ARRAY' AS is_array
  FROM leaves
),
typed AS (
  SELECT path, is_array,
         CASE base WHEN 'UBIGINT' THEN 'bigint' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                   WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS base_type
  FROM named
)
SELECT path, CASE WHEN is_array THEN 'array<' || base_type || '>' ELSE base_type END AS data_type
FROM typed
