-- Distinct reporting cities per country and UTC day over every feed row (exact count).
WITH zones AS (SELECT DISTINCT city, country FROM city_zones)
SELECT z.country, CAST(CAST(o.datetime AS TIMESTAMP) AS DATE) AS day, count(DISTINCT o.city) AS cities
FROM observations o JOIN zones z ON replace(o.city, '_', ' ') = z.city
GROUP BY ALL
