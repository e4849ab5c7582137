-- Per city and measure: null, blank, zero, rescaled and malformed cells of the raw feed.
WITH cells AS (
  SELECT replace(city, '_', ' ') AS city, m.measure, m.v
  FROM observations,
       (VALUES ('temperature'), ('pressure'), ('humidity'), ('weather_description')) AS ms(measure),
       LATERAL (SELECT ms.measure AS measure,
                       CASE ms.measure WHEN 'temperature' THEN temperature WHEN 'pressure' THEN pressure
                                       WHEN 'humidity' THEN humidity ELSE weather_description END AS v) AS m
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(v, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
                 THEN try_cast(trim(v) AS DOUBLE) END AS x
  FROM cells
)
SELECT city, measure, count(*) AS cells,
       count(*) FILTER (WHERE v IS NULL) AS null_cells,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(v, '^[\s\x{00A0}]*$')) AS empty_cells,
       count(*) FILTER (WHERE x = 0) AS zero_cells,
       count(*) FILTER (WHERE measure = 'temperature' AND x > 400) AS scaled_cells,
       count(*) FILTER (WHERE CASE WHEN measure = 'weather_description'
                                  THEN v <> 'sky is clear' AND lower(trim(regexp_replace(v, '[\s\x{00A0}]+', ' ', 'g'))) = 'sky is clear'
                                  ELSE v IS NOT NULL AND NOT regexp_matches(v, '^[\s\x{00A0}]*$') AND x IS NULL END) AS malformed_cells
FROM parsed GROUP BY city, measure
