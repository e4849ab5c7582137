-- Per city: delivered rows, distinct rows, readings, corrected readings, late rows, largest lag.
WITH d AS (SELECT datetime, city, temperature, pressure, humidity, weather_description, received_at,
                  count(*) AS copies FROM observations GROUP BY ALL),
l AS (SELECT *, epoch_us(received_at - timezone('UTC', CAST(datetime AS TIMESTAMP))) / 3.6e9 AS lag FROM d),
r AS (SELECT city, datetime, sum(copies) AS rows, count(*) AS versions,
             count(*) FILTER (WHERE lag > 24) AS late, max(lag) AS max_lag FROM l GROUP BY city, datetime)
SELECT replace(city, '_', ' ') AS city, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) AS readings, count(*) FILTER (WHERE versions > 1) AS corrected_readings,
       CAST(sum(late) AS BIGINT) AS late_rows, max(max_lag) AS max_lag_hours
FROM r GROUP BY city
