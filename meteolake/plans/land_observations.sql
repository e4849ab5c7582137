-- Distinct deliveries of the feed with typed values (no rescaling, zeros kept).
WITH d AS (SELECT DISTINCT * FROM observations),
typed AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         CASE WHEN regexp_matches(temperature, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(temperature) AS DOUBLE) END AS temperature,
         CASE WHEN regexp_matches(pressure, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(pressure) AS DOUBLE) END AS pressure,
         CASE WHEN regexp_matches(humidity, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(humidity) AS DOUBLE) END AS humidity,
         weather_description, received_at
  FROM d
  WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT city, ts_utc, temperature, pressure, humidity, weather_description, received_at FROM typed
