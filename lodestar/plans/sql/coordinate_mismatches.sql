-- Records whose reclat/reclong differ from the point's coordinates by more than 0.1 degrees.
WITH located AS (
  SELECT id, name, CAST(reclat AS DOUBLE) AS reclat, CAST(reclong AS DOUBLE) AS reclong,
         geolocation.coordinates[2] AS geo_lat, geolocation.coordinates[1] AS geo_lon
  FROM impact_records
)
SELECT id, name, reclat, reclong, geo_lat, geo_lon
FROM located
WHERE reclat IS NOT NULL AND reclong IS NOT NULL AND geo_lat IS NOT NULL AND geo_lon IS NOT NULL
  AND (abs(reclat - geo_lat) > 0.1 OR abs(reclong - geo_lon) > 0.1)
