-- Deliveries whose body is not exactly one JSON array of objects.
SELECT feed_id, file_name, received_at
FROM impact_feed_files
WHERE NOT coalesce(CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
    END, false)
