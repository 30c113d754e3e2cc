-- Distinct places are linked when at most 5 km apart; every field is found by following all links from its smallest place.
WITH RECURSIVE placed AS (
    SELECT TRY_CAST(reclat AS DOUBLE) + 0.0 AS lat, TRY_CAST(reclong AS DOUBLE) + 0.0 AS lon FROM impact_records
), places AS (
    SELECT lat, lon, count(*) AS n, row_number() OVER (ORDER BY lat, lon) AS id FROM placed
    WHERE isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY lat, lon
), links AS (
    SELECT a.id AS a, b.id AS b FROM places a JOIN places b ON abs(a.lat - b.lat) < 0.05
    WHERE 2 * 6371.0 * asin(least(1.0, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 5
), reached(id, root) AS (
    SELECT id, id FROM places
    UNION
    SELECT l.b, r.root FROM reached r JOIN links l ON l.a = r.id WHERE l.b > r.root
), fields AS (
    SELECT id, min(root) AS root FROM reached GROUP BY id
)
SELECT south.lat AS south_lat, south.lon AS south_lon, count(*)::BIGINT AS n_places, sum(p.n)::BIGINT AS n_records
FROM fields f JOIN places p ON p.id = f.id JOIN places south ON south.id = f.root
GROUP BY south.lat, south.lon HAVING count(*) > 1
