-- |summer - winter| midday mean temperature per city and local year, both seasons present.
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
),
means AS (
  SELECT year, country, city, CASE WHEN month IN (1, 2, 3, 4) THEN 1 ELSE 2 END AS season,
         avg(temperature) AS mean
  FROM facts
  WHERE temperature IS NOT NULL AND hour BETWEEN 12 AND 15 AND month IN (1, 2, 3, 4, 6, 7, 8, 9)
  GROUP BY ALL
),
gaps AS (
  SELECT a.year, a.country, a.city, abs(b.mean - a.mean) AS gap
  FROM means a JOIN means b ON a.year = b.year AND a.city = b.city AND a.season = 1 AND b.season = 2
),
dense AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY country, year ORDER BY gap DESC) AS INTEGER) AS position
  FROM gaps
),
kept AS (
  SELECT year, country, city, coalesce(abs(max(mean) FILTER (season = 2) - max(mean) FILTER (season = 1)), max(mean)) AS gap
  FROM means GROUP BY year, country, city
),
ordinal AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country, year ORDER BY gap DESC, city) AS INTEGER) AS position
  FROM kept
)
SELECT year, country, city, gap FROM gaps
