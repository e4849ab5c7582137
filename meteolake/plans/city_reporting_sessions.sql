-- Reporting sessions of each city over the whole feed: distinct reading times split by silences over three hours.
WITH r AS (SELECT DISTINCT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts FROM observations),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY city ORDER BY ts) IS NULL
                       OR epoch(ts - lag(ts) OVER (PARTITION BY city ORDER BY ts)) > 3 * 3600 THEN 1 ELSE 0 END AS new
      FROM r),
g AS (SELECT *, sum(new) OVER (PARTITION BY city ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM f)
SELECT city, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings FROM g GROUP BY city, s
