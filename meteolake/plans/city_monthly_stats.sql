-- Per measure, city, local year and month: mean, min, max, sample stddev.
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
         CASE WHEN c.weather_description = 'sky is clear' THEN 1 ELSE 0 END AS is_clear
  FROM cur c JOIN zones z ON replace(c.city, '_', ' ') = z.city
),
facts AS (
  SELECT city, country, timezone, ts_utc, ts_local,
         CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
         CAST(day(ts_local) AS INTEGER) AS day, CAST(hour(ts_local) AS INTEGER) AS hour,
         nullif(CASE WHEN t_raw > 400 THEN t_raw / 1000 ELSE t_raw END, 0) AS temperature,
         nullif(p_raw, 0) AS pressure, nullif(h_raw, 0) AS humidity, is_clear
  FROM typed
)
SELECT measure, city, year, month, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_samp(v) AS stddev
FROM (
  SELECT 'temperature' AS measure, city, year, month, temperature AS v FROM facts
  UNION ALL SELECT 'pressure', city, year, month, pressure FROM facts
  UNION ALL SELECT 'humidity', city, year, month, humidity FROM facts
) WHERE v IS NOT NULL
GROUP BY measure, city, year, month
