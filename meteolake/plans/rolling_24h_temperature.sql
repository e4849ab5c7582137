-- Each reading's city mean temperature over the preceding 24 hours, itself included.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
),
t AS (SELECT * FROM u WHERE temperature IS NOT NULL)
SELECT city, ts_utc, temperature,
       avg(temperature) OVER w AS window_mean, count(temperature) OVER w AS window_readings
FROM t
WINDOW w AS (PARTITION BY city ORDER BY ts_utc RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
