-- Share of the hours of each UTC month holding at least one reading, per city.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
)
SELECT city, CAST(year(ts_utc) AS INTEGER) AS year, CAST(month(ts_utc) AS INTEGER) AS month,
       count(DISTINCT date_trunc('hour', ts_utc)) AS hours_covered,
       CAST(day(last_day(min(ts_utc))) * 24 AS INTEGER) AS hours_in_month,
       count(DISTINCT date_trunc('hour', ts_utc)) / (day(last_day(min(ts_utc))) * 24) AS coverage
FROM u GROUP BY city, year(ts_utc), month(ts_utc)
