-- Clear readings per city and local day, counting only deliveries at most seven days late.
WITH cur AS (
  SELECT * FROM observations
  WHERE received_at <= timezone('UTC', CAST(datetime AS TIMESTAMP)) + INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC) = 1
),
zones AS (SELECT DISTINCT city, country, timezone FROM city_zones),
facts AS (
  SELECT replace(c.city, '_', ' ') AS city,
         timezone(z.timezone, timezone('UTC', CAST(c.datetime AS TIMESTAMP))) AS ts_local,
         CASE WHEN c.weather_description = 'sky is clear' THEN 1 ELSE 0 END AS is_clear
  FROM cur c JOIN zones z ON replace(c.city, '_', ' ') = z.city
)
SELECT CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
       CAST(day(ts_local) AS INTEGER) AS day, city, CAST(sum(is_clear) AS BIGINT) AS hours
FROM facts GROUP BY ALL
