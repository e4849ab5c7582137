-- Cities whose dimension country or zone differs from the nearest gazetteer place.
WITH c AS (SELECT DISTINCT * FROM city_attributes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT c.city, p.place_id, p.country, p.timezone, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(p.latitude - c.latitude) / 2), 2)
         + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2))))) AS distance_km FROM c, gazetteer p),
best AS (SELECT * FROM d WHERE distance_km <= 100
         QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance_km, place_id) = 1),
z AS (SELECT DISTINCT * FROM city_zones)
SELECT z.city, z.country, z.timezone, b.place_id, b.country AS place_country, b.timezone AS place_timezone,
       b.distance_km
FROM z JOIN best b ON b.city = z.city
WHERE z.country <> b.country OR z.timezone IS DISTINCT FROM b.timezone
