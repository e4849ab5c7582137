"""The three headline reports written in Spark SQL over a prepared fact table.

The fact table (``plans.common.localized_facts``) is passed to ``spark.sql``
as a DataFrame argument and the thresholds as named parameters, so the SQL
text is fixed and the optimizer sees one plan, exactly as for the DataFrame
forms in :mod:`meteolake.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.readings import MEASURES
from meteolake.plans.common import localized_facts

CLEAR_SKY_SQL = """
WITH daily AS (
  SELECT year, month, day, city, SUM(is_clear) AS hours
  FROM {facts}
  WHERE month IN (:m1, :m2, :m3)
  GROUP BY year, month, day, city
), monthly AS (
  SELECT year, month, city
  FROM daily WHERE hours >= :min_hours
  GROUP BY year, month, city HAVING COUNT(*) >= :min_days
)
SELECT year, city FROM monthly GROUP BY year, city HAVING COUNT(DISTINCT month) = 3
"""

MONTHLY_STATS_SQL = """
WITH stats AS (
  SELECT country, year, month,
         AVG(temperature) AS t_mean, MIN(temperature) AS t_min, MAX(temperature) AS t_max,
         STDDEV_SAMP(temperature) AS t_sd, COUNT(temperature) AS t_n,
         AVG(pressure) AS p_mean, MIN(pressure) AS p_min, MAX(pressure) AS p_max,
         STDDEV_SAMP(pressure) AS p_sd, COUNT(pressure) AS p_n,
         AVG(humidity) AS h_mean, MIN(humidity) AS h_min, MAX(humidity) AS h_max,
         STDDEV_SAMP(humidity) AS h_sd, COUNT(humidity) AS h_n
  FROM {facts}
  GROUP BY country, year, month
)
SELECT measure, country, year, month, mean, min, max, stddev
FROM stats
LATERAL VIEW INLINE(ARRAY(
  NAMED_STRUCT('measure', 'temperature', 'n', t_n, 'mean', t_mean, 'min', t_min, 'max', t_max, 'stddev', t_sd),
  NAMED_STRUCT('measure', 'pressure', 'n', p_n, 'mean', p_mean, 'min', p_min, 'max', p_max, 'stddev', p_sd),
  NAMED_STRUCT('measure', 'humidity', 'n', h_n, 'mean', h_mean, 'min', h_min, 'max', h_max, 'stddev', h_sd)
)) m AS measure, n, mean, min, max, stddev
WHERE n > 0
"""

GAP_RANKING_SQL = """
WITH sums AS (
  -- Decimal sums and a single division give equal gaps equal numbers.
  SELECT year, country, city,
         CAST(SUM(CAST(temperature AS DECIMAL(24,12))) FILTER (WHERE month <= 4) AS DECIMAL(24,12)) AS winter,
         CAST(COUNT(temperature) FILTER (WHERE month <= 4) AS DECIMAL(10,0)) AS winter_n,
         CAST(SUM(CAST(temperature AS DECIMAL(24,12))) FILTER (WHERE month > 4) AS DECIMAL(24,12)) AS summer,
         CAST(COUNT(temperature) FILTER (WHERE month > 4) AS DECIMAL(10,0)) AS summer_n
  FROM {facts}
  WHERE temperature IS NOT NULL AND hour BETWEEN 12 AND 15
    AND month IN (1, 2, 3, 4, 6, 7, 8, 9) AND year IN (:previous, :current)
  GROUP BY year, country, city
), gaps AS (
  SELECT year, country, city,
         CAST(ABS(summer * winter_n - winter * summer_n) / (winter_n * summer_n) AS DOUBLE) AS gap
  FROM sums WHERE winter_n > 0 AND summer_n > 0
), ranked AS (
  SELECT year, country, city,
         DENSE_RANK() OVER (PARTITION BY country, year ORDER BY gap DESC) AS position
  FROM gaps
)
SELECT c.country, c.city, :current AS currentYear, CAST(c.position AS INT) AS currentPosition,
       :previous AS lastYear, CAST(p.position AS INT) AS lastPosition
FROM ranked c JOIN ranked p ON p.country = c.country AND p.city = c.city AND p.year = :previous
WHERE c.year = :current AND c.position <= :k
"""

SQL_REPORTS = {
    "sql_clear_sky_cities": (CLEAR_SKY_SQL, {"m1": 2, "m2": 3, "m3": 4, "min_hours": 18, "min_days": 15}),
    "sql_country_monthly_stats": (MONTHLY_STATS_SQL, {}),
    "sql_seasonal_gap_ranking": (GAP_RANKING_SQL, {"current": 2017, "previous": 2016, "k": 3}),
}


def sql_report(spark: SparkSession, name: str, facts: DataFrame, **params) -> DataFrame:
    """Runs report ``name`` of :data:`SQL_REPORTS` over ``facts``; ``params``
    override its named parameters."""
    text, defaults = SQL_REPORTS[name]
    return spark.sql(text, args={**defaults, **params}, facts=facts)


def sql_clear_sky_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    """The clear-sky report (February to April) in SQL."""
    facts = localized_facts(spark, input_dir, measures=(), condition="flag", months=(2, 3, 4))
    return sql_report(spark, "sql_clear_sky_cities", facts)


def sql_country_monthly_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """The country monthly statistics in SQL."""
    facts = localized_facts(spark, input_dir, MEASURES, condition=None)
    return sql_report(spark, "sql_country_monthly_stats", facts)


def sql_seasonal_gap_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """The dense seasonal gap ranking in SQL."""
    facts = localized_facts(spark, input_dir, ("temperature",), condition=None,
                            utc_from="2015-12-31 00:00:00", utc_until="2018-01-02 00:00:00")
    return sql_report(spark, "sql_seasonal_gap_ranking", facts)
