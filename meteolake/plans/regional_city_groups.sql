-- Groups of cities linked by chains of neighbours at most 50 km apart (recursive closure).
WITH RECURSIVE c AS (SELECT DISTINCT * FROM city_attributes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
e AS (SELECT c.city AS a, p.city AS b FROM c, c p
      WHERE 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
         pow(sin(radians(p.latitude - c.latitude) / 2), 2)
         + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2))))) <= 50),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
grp AS (SELECT a AS city, min(b) AS group_city FROM reach GROUP BY a)
SELECT city, group_city, count(*) OVER (PARTITION BY group_city) AS group_size FROM grp
