-- Nearest gazetteer place within 100 km of each city (brute force), ties to the smaller id.
WITH c AS (SELECT DISTINCT * FROM city_attributes),
d AS (SELECT c.city, p.place_id, p.country, p.timezone, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(p.latitude - c.latitude) / 2), 2)
         + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2))))) AS distance_km
      FROM c, gazetteer p WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL),
best AS (SELECT * FROM d WHERE distance_km <= 100
         QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance_km, place_id) = 1)
SELECT c.city, b.place_id, b.distance_km, b.country, b.timezone
FROM (SELECT DISTINCT city FROM c) c LEFT JOIN best b ON b.city = c.city
