-- Per city and local year: readings, temperature statistics, clear days and clear months.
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
daily AS (SELECT city, year, month, day, sum(is_clear) AS hours FROM facts GROUP BY ALL),
monthly AS (SELECT city, year, month, count(*) FILTER (WHERE hours >= 18) AS cd FROM daily GROUP BY ALL),
yearly AS (SELECT city, year, sum(cd) AS clear_days, count(*) FILTER (WHERE cd >= 15) AS clear_months
           FROM monthly GROUP BY ALL)
SELECT f.city, f.year, count(*) AS readings, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CAST(any_value(y.clear_days) AS BIGINT) AS clear_days, CAST(any_value(y.clear_months) AS BIGINT) AS clear_months
FROM facts f JOIN yearly y ON f.city = y.city AND f.year = y.year
GROUP BY f.city, f.year
