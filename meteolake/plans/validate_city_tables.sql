-- Problems of the city tables that would stop the reports or geocoding.
WITH feed AS (SELECT DISTINCT replace(city, '_', ' ') AS city FROM observations),
z AS (SELECT DISTINCT * FROM city_zones), a AS (SELECT DISTINCT * FROM city_attributes)
SELECT 'missing_zone' AS issue, city FROM feed WHERE city NOT IN (SELECT city FROM z)
UNION SELECT 'missing_attributes', city FROM feed WHERE city NOT IN (SELECT city FROM a)
UNION SELECT 'conflicting_zone', city FROM z GROUP BY city HAVING count(*) > 1
UNION SELECT 'conflicting_attributes', city FROM a GROUP BY city HAVING count(*) > 1
UNION SELECT 'null_coordinates', city FROM a WHERE latitude IS NULL OR longitude IS NULL
