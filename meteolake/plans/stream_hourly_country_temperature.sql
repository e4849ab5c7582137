-- One-hour UTC temperature windows per country, counting only deliveries at most 48 hours late.
WITH cur AS (
  SELECT * FROM observations
  WHERE received_at <= timezone('UTC', CAST(datetime AS TIMESTAMP)) + INTERVAL 48 HOUR
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
zones AS (SELECT DISTINCT city, country, timezone FROM city_zones),
t AS (
  SELECT z.country, date_trunc('hour', CAST(c.datetime AS TIMESTAMP)) AS window_start,
         nullif(CASE WHEN v > 400 THEN v / 1000 ELSE v END, 0) AS temperature
  FROM (SELECT *, try_cast(nullif(trim(temperature), '') AS DOUBLE) AS v FROM cur) c
  JOIN zones z ON replace(c.city, '_', ' ') = z.city
)
SELECT country, window_start, avg(temperature) AS mean, min(temperature) AS min, max(temperature) AS max,
       count(*) AS readings
FROM t WHERE temperature IS NOT NULL GROUP BY country, window_start
