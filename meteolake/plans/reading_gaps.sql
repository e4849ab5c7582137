-- Silences longer than three hours between consecutive readings of a city.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
u AS (
  SELECT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc,
         nullif(CASE WHEN t > 400 THEN t / 1000 ELSE t END, 0) AS temperature, weather_description
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS t FROM cur)
),
seq AS (SELECT city, lag(ts_utc) OVER (PARTITION BY city ORDER BY ts_utc) AS gap_start, ts_utc AS gap_end FROM u)
SELECT city, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS hours
FROM seq WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 3 * 3600
