-- Longest run of consecutive clear days per city and local year.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
zones AS (SELECT DISTINCT city, country, timezone FROM city_zones),
typed AS (
  SELECT replace(c.city, '_', ' ') AS city, z.country, z.timezone,
         CAST(c.datetime AS TIMESTAMP) AS ts_utc,
         timezone(z.timezone, timezone('UTC', CAST(c.datetime AS TIMESTAMP))) AS ts_local,
         try_cast(nullif(trim(c.temperature), '') AS DOUBLE) AS t_raw,
         try_cast(nullif(trim(c.pressure), '') AS DOUBLE) AS p_raw,
         try_cast(nullif(trim(c.humidity), '') AS DOUBLE) AS h_raw,
         c.weather_description,
         CASE WHEN c.weather_description = 'sky is clear' THEN 1 ELSE 0 END AS is_clear
  FROM cur c JOIN zones z ON replace(c.city, '_', ' ') = z.city
),
facts AS (
  SELECT city, country, timezone, ts_utc, ts_local, CAST(ts_local AS DATE) AS local_date,
         CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
         CAST(day(ts_local) AS INTEGER) AS day, CAST(hour(ts_local) AS INTEGER) AS hour,
         nullif(CASE WHEN t_raw > 400 THEN t_raw / 1000 ELSE t_raw END, 0) AS temperature,
         nullif(p_raw, 0) AS pressure, nullif(h_raw, 0) AS humidity, weather_description, is_clear
  FROM typed
),
days AS (SELECT city, year, local_date AS d FROM facts GROUP BY ALL HAVING sum(is_clear) >= 18),
isl AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY city, year ORDER BY d) AS INTEGER) AS g FROM days),
runs AS (SELECT city, year, CAST(count(*) AS INTEGER) AS length, min(d) AS first_day FROM isl GROUP BY city, year, g)
SELECT city, year, max(length) AS longest, arg_min(first_day, (-length, first_day)) AS first_day
FROM runs GROUP BY city, year
