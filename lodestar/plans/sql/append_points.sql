-- The extracted points followed by every extra point, duplicates kept.
SELECT geolocation.type AS type, geolocation.coordinates[1] AS longitude, geolocation.coordinates[2] AS latitude
FROM impact_records
WHERE geolocation IS NOT NULL AND geolocation.coordinates[1] IS NOT NULL AND geolocation.coordinates[2] IS NOT NULL
UNION ALL
SELECT type, CAST(longitude AS DOUBLE), CAST(latitude AS DOUBLE) FROM extra_points
