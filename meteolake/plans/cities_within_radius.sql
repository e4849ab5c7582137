-- Every gazetteer place within 100 km of each city (brute force over all pairs).
WITH c AS (SELECT DISTINCT * FROM city_attributes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT c.city, p.place_id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(p.latitude - c.latitude) / 2), 2)
         + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2))))) AS distance_km FROM c, gazetteer p)
SELECT city, place_id, distance_km FROM d WHERE distance_km <= 100
