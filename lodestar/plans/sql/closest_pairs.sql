-- Brute force over all pairs: the 15 smallest rounded haversine distances with id1 < id2.
WITH points AS (
  SELECT id, name, CAST(reclat AS DOUBLE) AS lat, CAST(reclong AS DOUBLE) AS lon
  FROM impact_records
  WHERE id IS NOT NULL AND reclat IS NOT NULL AND reclong IS NOT NULL
),
finite AS (SELECT * FROM points WHERE isfinite(lat) AND isfinite(lon)),
paired AS (
  SELECT a.id AS id1, a.name AS name1, b.id AS id2, b.name AS name2,
         a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM finite a JOIN finite b ON a.id < b.id
),
halved AS (SELECT id1, name1, id2, name2, power(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * power(sin(radians(lon2 - lon1) / 2), 2) AS h FROM paired),
measured AS (
  SELECT id1, name1, id2, name2,
         round(2 * 6371.0 * atan2(sqrt(CASE WHEN h > 1 THEN 1.0 WHEN h < 0 THEN 0.0 ELSE h END),
                                  sqrt(1 - CASE WHEN h > 1 THEN 1.0 WHEN h < 0 THEN 0.0 ELSE h END)), 6) AS distance
  FROM halved
)
SELECT CAST(row_number() OVER (ORDER BY distance, id1, id2, name1, name2) AS BIGINT) AS rank,
       id1, name1, id2, name2, CAST(distance AS DOUBLE) AS distance
FROM measured
ORDER BY distance, id1, id2, name1, name2
LIMIT 15
