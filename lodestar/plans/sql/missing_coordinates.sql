-- Records without a usable point (null point, null array, fewer than two elements), by year.
SELECT id, name, fall, year
FROM impact_records
WHERE geolocation IS NULL OR geolocation.coordinates IS NULL OR len(geolocation.coordinates) < 2
ORDER BY year NULLS FIRST
