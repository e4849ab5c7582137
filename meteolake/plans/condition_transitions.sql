-- Changes of weather description between consecutive readings of a city.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
),
seq AS (SELECT city, lag(weather_description) OVER (PARTITION BY city ORDER BY ts_utc) AS f,
               weather_description AS t FROM u)
SELECT city, f AS from_condition, t AS to_condition, count(*) AS transitions
FROM seq WHERE f IS NOT NULL AND f <> '' AND t IS NOT NULL AND t <> '' AND f <> t
GROUP BY ALL
