-- Highest and lowest temperature per city and the earliest time of each.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
),
ext AS (SELECT city, max(temperature) AS mx, min(temperature) AS mn FROM u GROUP BY city)
SELECT e.city, e.mx AS max_temperature,
       (SELECT min(ts_utc) FROM u WHERE u.city = e.city AND u.temperature = e.mx) AS max_at,
       e.mn AS min_temperature,
       (SELECT min(ts_utc) FROM u WHERE u.city = e.city AND u.temperature = e.mn) AS min_at
FROM ext e WHERE e.mx IS NOT NULL
