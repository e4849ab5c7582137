-- Every faulty time and number of the measure files and every city the reports can't use.
WITH cells AS (
  SELECT folder, file, line, [trim(c, '"') FOR c IN regexp_extract_all(text || ',', '("[^"]*"|[^,]*),', 1)] AS c
  FROM input_files
),
heads AS (SELECT folder, file, [replace(x, '_', ' ') FOR x IN c] AS names FROM cells WHERE line = 1 AND folder <> 'city_attributes'),
body AS (SELECT cells.*, names FROM cells JOIN heads USING (folder, file) WHERE line > 1),
numbers AS (
  SELECT folder, file, line, unnest(names[2:]) AS city, unnest(c[2:]) AS text FROM body WHERE folder <> 'weather_description'
),
listed AS (
  SELECT c[1] AS city, try_cast(nullif(c[2], '') AS DOUBLE) AS lat, try_cast(nullif(c[3], '') AS DOUBLE) AS lon
  FROM cells WHERE folder = 'city_attributes' AND line > 1
),
per_city AS (
  SELECT city, bool_or(lat IS NULL OR lon IS NULL) AS incomplete, count(DISTINCT {'lat': lat, 'lon': lon}) > 1 AS conflicting,
         min(lat) AS lat, min(lon) AS lon
  FROM listed GROUP BY city
),
near AS (
  SELECT city, timezone, 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(p.latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - lon) / 2), 2)))) AS km
  FROM per_city, gazetteer p WHERE NOT incomplete AND NOT conflicting
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY km, place_id) = 1
),
whole AS (
  SELECT DISTINCT 'missing_city' AS issue, n AS city FROM (SELECT unnest(names[2:]) AS n FROM heads) WHERE n NOT IN (SELECT city FROM listed)
  UNION ALL SELECT 'no_coordinates', city FROM per_city WHERE incomplete
  UNION ALL SELECT 'conflicting_city', city FROM per_city WHERE conflicting
  UNION ALL SELECT 'no_place', city FROM near WHERE km > 100 OR timezone IS NULL
)
SELECT 'bad_time' AS issue, folder, file, line, NULL::VARCHAR AS city, c[1] AS text FROM body
WHERE NOT regexp_full_match(c[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') OR try_cast(c[1] AS TIMESTAMP) IS NULL
UNION ALL
SELECT 'bad_number', folder, file, line, city, text FROM numbers
WHERE text <> '' AND (try_cast(text AS DOUBLE) IS NULL OR NOT isfinite(try_cast(text AS DOUBLE)))
UNION ALL
SELECT issue, NULL, NULL, NULL, city, NULL FROM whole
