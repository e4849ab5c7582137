-- Hourly grid with gaps of up to six hours filled by linear interpolation.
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
              FROM grid g LEFT JOIN hourly h ON g.city = h.city AND g.hour_utc = h.hour_utc),
ctx AS (
  SELECT city, hour_utc, temperature,
    (SELECT max(b.hour_utc) FROM resampled b WHERE b.city = r.city AND b.temperature IS NOT NULL
       AND b.hour_utc < r.hour_utc AND b.hour_utc >= r.hour_utc - INTERVAL 6 HOUR) AS ha,
    (SELECT min(b.hour_utc) FROM resampled b WHERE b.city = r.city AND b.temperature IS NOT NULL
       AND b.hour_utc > r.hour_utc AND b.hour_utc <= r.hour_utc + INTERVAL 6 HOUR) AS hb
  FROM resampled r
),
vals AS (
  SELECT c.*, a.temperature AS va, b.temperature AS vb
  FROM ctx c LEFT JOIN resampled a ON a.city = c.city AND a.hour_utc = c.ha
             LEFT JOIN resampled b ON b.city = c.city AND b.hour_utc = c.hb
)
SELECT city, hour_utc,
       CASE WHEN temperature IS NULL AND ha IS NOT NULL AND hb IS NOT NULL AND epoch(hb - ha) <= 6 * 3600
            THEN va + (vb - va) * epoch(hour_utc - ha) / epoch(hb - ha) ELSE temperature END AS temperature,
       (temperature IS NULL AND ha IS NOT NULL AND hb IS NOT NULL AND epoch(hb - ha) <= 6 * 3600) AS interpolated
FROM vals
