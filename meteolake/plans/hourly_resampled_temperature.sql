-- Temperature on a regular UTC hourly grid per city.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
),
hourly AS (SELECT city, date_trunc('hour', ts_utc) AS hour_utc, count(*) AS readings,
                  avg(temperature) AS temperature FROM u GROUP BY ALL),
grid AS (SELECT city, unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
         FROM hourly GROUP BY city),
resampled AS (SELECT g.city, CAST(g.hour_utc AS TIMESTAMP) AS hour_utc, coalesce(h.readings, 0) AS readings, h.temperature
              FROM grid g LEFT JOIN hourly h ON g.city = h.city AND g.hour_utc = h.hour_utc)
SELECT city, hour_utc, readings, temperature FROM resampled
