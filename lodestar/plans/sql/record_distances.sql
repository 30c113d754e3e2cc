-- Haversine km (R = 6371) between each record's reclat/reclong and its point.
WITH located AS (
  SELECT id, name, CAST(reclat AS DOUBLE) AS lat1, CAST(reclong AS DOUBLE) AS lon1,
         geolocation.coordinates[2] AS lat2, geolocation.coordinates[1] AS lon2
  FROM impact_records
),
halved AS (SELECT id, name, power(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * power(sin(radians(lon2 - lon1) / 2), 2) AS h FROM located),
clamped AS (SELECT id, name, CASE WHEN h > 1 THEN 1.0 WHEN h < 0 THEN 0.0 ELSE h END AS h FROM halved)
SELECT id, name, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance
FROM clamped
