-- Readings delivered with differing rows, with first and last delivery and the winning values.
WITH d AS (SELECT DISTINCT * FROM observations),
g AS (SELECT city, datetime, count(*) AS versions, min(received_at) AS first_received,
             max(received_at) AS last_received FROM d GROUP BY city, datetime HAVING count(*) > 1)
SELECT replace(g.city, '_', ' ') AS city, CAST(g.datetime AS TIMESTAMP) AS ts_utc, g.versions,
       g.first_received, g.last_received, d.temperature, d.pressure, d.humidity, d.weather_description
FROM g JOIN d ON d.city = g.city AND d.datetime = g.datetime AND d.received_at = g.last_received
