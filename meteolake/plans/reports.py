"""The three headline reports and the intermediate tables they are built from.

* clear-sky cities: per local year, cities with at least 15 clear days in
  each of a set of months (a day is clear with 18 or more clear readings);
* country monthly statistics of temperature, pressure and humidity;
* seasonal gap ranking: per country, the cities with the largest gap between
  summer and winter midday mean temperature in one year, with their rank in
  the year before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.operators.aggregate import measure_statistics
from meteolake.operators.clearsky import (
    MIN_CLEAR_DAYS, MIN_CLEAR_HOURS, all_months_qualify, daily_condition_hours, qualifying_months,
)
from meteolake.operators.ranking import collect_ranked_lists, rank_dense, rank_ordinal
from meteolake.operators.readings import MEASURES
from meteolake.operators.seasons import SEASONS, season_gaps_from_facts, season_means
from meteolake.plans.common import localized_facts

# The clear-sky report's months: February to April.
CLEAR_SKY_MONTHS = (2, 3, 4)
# The year the seasonal gap ranking reports on, and the year it compares with.
CURRENT_YEAR = 2017
PREVIOUS_YEAR = 2016
TOP_K = 3


# ---------------------------------------------------------------- clear sky

def daily_clear_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and local day, the number of clear readings (0 if none)."""
    facts = localized_facts(spark, input_dir, measures=(), condition="flag")
    return daily_condition_hours(facts).select("year", "month", "day", "city", "hours")


def monthly_clear_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and local month, the number of clear days, keeping months with at least 15."""
    return qualifying_months(daily_clear_hours(spark, input_dir)).select("year", "month", "city", "days")


def clear_sky_cities(spark: SparkSession, input_dir: str,
                     months: Sequence[int] = CLEAR_SKY_MONTHS,
                     min_hours: int = MIN_CLEAR_HOURS, min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """Per local year, cities with at least ``min_days`` clear days in each of ``months``.

    Only the requested local months are read past the shuffle; their UTC
    neighbours are filtered out before it.
    """
    facts = localized_facts(spark, input_dir, measures=(), condition="flag", months=months)
    return clear_sky_from_facts(facts, months, min_hours, min_days)


def clear_sky_from_facts(facts: DataFrame, months: Sequence[int] = CLEAR_SKY_MONTHS,
                         min_hours: int = MIN_CLEAR_HOURS, min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """The clear-sky report over an already localized fact table."""
    facts = facts.where(F.col("month").isin(sorted(set(months))))
    monthly = qualifying_months(daily_condition_hours(facts), min_hours, min_days)
    return all_months_qualify(monthly, months)


def clear_sky_cities_mar_may(spark: SparkSession, input_dir: str) -> DataFrame:
    """The clear-sky report for March, April and May."""
    return clear_sky_cities(spark, input_dir, months=(3, 4, 5))


# ------------------------------------------------------- monthly statistics

def _monthly_stats(spark, input_dir, key, zero_is_missing=True) -> DataFrame:
    facts = localized_facts(spark, input_dir, MEASURES, condition=None,
                            zero_is_missing=zero_is_missing)
    return monthly_stats_from_facts(facts, key)


def monthly_stats_from_facts(facts: DataFrame, key: str = "country") -> DataFrame:
    """Monthly statistics of all measures per ``key`` over a localized fact table."""
    stats = measure_statistics(facts, [key, "year", "month"], MEASURES)
    return stats.select("measure", key, "year", "month", "mean", "min", "max", "stddev")


def country_monthly_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per measure, country, local year and month: mean, min, max, sample stddev.

    Zero and empty cells are missing; temperatures above 400 are rescaled.
    """
    return _monthly_stats(spark, input_dir, "country")


def country_monthly_stats_keep_zeros(spark: SparkSession, input_dir: str) -> DataFrame:
    """Country monthly statistics with true zero readings kept as values."""
    return _monthly_stats(spark, input_dir, "country", zero_is_missing=False)


def city_monthly_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per measure, city, local year and month: mean, min, max, sample stddev."""
    return _monthly_stats(spark, input_dir, "city")


def localized_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The shared fact table: current readings with local time and typed measures."""
    facts = localized_facts(spark, input_dir, MEASURES, condition="flag")
    return facts.select("city", "country", "timezone", "ts_utc", "ts_local", "year", "month",
                        "day", "hour", "temperature", "pressure", "humidity", "is_clear")


# ------------------------------------------------------------ seasonal gaps

_SEASON_MONTHS = sorted({m for ms in SEASONS.values() for m in ms})


def _temperature_facts(spark, input_dir, years: Sequence[int] | None = None) -> DataFrame:
    bounds = {}
    if years:
        # Local years reach at most 14 hours into the neighbouring UTC days.
        bounds = {"utc_from": f"{min(years) - 1}-12-31 00:00:00",
                  "utc_until": f"{max(years) + 1}-01-02 00:00:00"}
    return localized_facts(spark, input_dir, ("temperature",), condition=None,
                           months=_SEASON_MONTHS, **bounds)


def city_season_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city, local year and season, the mean midday (12-15 h) temperature."""
    return season_means(_temperature_facts(spark, input_dir)).select(
        "year", "country", "city", "season", "mean")


def city_season_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and local year with both seasons, |summer mean - winter mean|."""
    return season_gaps_from_facts(_temperature_facts(spark, input_dir))


def season_gap_dense_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense rank of each city's seasonal gap within its country and year."""
    gaps = season_gaps_from_facts(_temperature_facts(spark, input_dir))
    return rank_dense(gaps, ["country", "year"], "gap").select(
        "year", "country", "city", "gap", "position")


def season_gap_ordinal_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordinal position of each city's gap (one-season cities keep their one mean)."""
    gaps = season_gaps_from_facts(_temperature_facts(spark, input_dir), unpaired="keep")
    return rank_ordinal(gaps, ["country", "year"], "gap", "city").select(
        "year", "country", "city", "gap", "position")


def ranked_gap_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per country and year, its cities ordered by ordinal gap position."""
    ranked = season_gap_ordinal_ranks(spark, input_dir)
    return collect_ranked_lists(ranked, ["year", "country"], "city", name="cities")


def top_gap_cities_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every local year, each country's cities in the top three dense positions."""
    ranked = season_gap_dense_ranks(spark, input_dir)
    return ranked.where(F.col("position") <= TOP_K)


def gap_rank_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each city's dense gap position moved from one local year to the next."""
    ranked = season_gap_dense_ranks(spark, input_dir).select("year", "country", "city", "position")
    w = Window.partitionBy("country", "city").orderBy("year")
    seq = ranked.withColumns({"_py": F.lag("year").over(w), "lastPosition": F.lag("position").over(w)})
    return (seq.where(F.col("_py") == F.col("year") - 1)
            .select("country", "city", "year", F.col("position").alias("currentPosition"),
                    "lastPosition",
                    (F.col("lastPosition") - F.col("position")).cast("int").alias("change")))


def ranking_report(ranked: DataFrame, current: int, previous: int, k: int, absent: str) -> DataFrame:
    """Pairs each city's current and previous position in one aggregation.

    A self-join of the ranked table would plan the whole fact pipeline twice
    (the year filters differ and are pushed below the window); one
    conditional aggregation per city reads it once.
    """
    year, pos = F.col("year"), F.col("position")
    both = (ranked.where(year.isin(current, previous))
            .groupBy("country", "city")
            .agg(F.max(F.when(year == current, pos)).alias("currentPosition"),
                 F.max(F.when(year == previous, pos)).alias("lastPosition"))
            .where(F.col("currentPosition") <= k))
    if absent == "drop":
        both = both.where(F.col("lastPosition").isNotNull())
    else:
        both = both.withColumn("lastPosition", F.coalesce("lastPosition", F.lit(0)))
    return both.select(
        "country", "city", F.lit(current).alias("currentYear"),
        F.col("currentPosition").cast("int").alias("currentPosition"), F.lit(previous).alias("lastYear"),
        F.col("lastPosition").cast("int").alias("lastPosition"))


def seasonal_gap_ranking(spark: SparkSession, input_dir: str, current: int = CURRENT_YEAR,
                         previous: int = PREVIOUS_YEAR, k: int = TOP_K) -> DataFrame:
    """Top-``k`` dense positions per country by ``current``-year gap, with the
    ``previous``-year position; cities without a previous gap are dropped."""
    facts = _temperature_facts(spark, input_dir, years=(previous, current))
    return gap_ranking_from_facts(facts, current, previous, k, positional=False)


def gap_ranking_from_facts(facts: DataFrame, current: int = CURRENT_YEAR, previous: int = PREVIOUS_YEAR,
                           k: int = TOP_K, positional: bool = False) -> DataFrame:
    """The seasonal gap ranking over a localized fact table (dense or positional)."""
    years = (previous, current)
    if positional:
        gaps = season_gaps_from_facts(facts, years=years, unpaired="keep")
        ranked = rank_ordinal(gaps, ["country", "year"], "gap", "city")
        return ranking_report(ranked, current, previous, k, "zero")
    gaps = season_gaps_from_facts(facts, years=years)
    ranked = rank_dense(gaps, ["country", "year"], "gap")
    return ranking_report(ranked, current, previous, k, "drop")


def seasonal_gap_ranking_positional(spark: SparkSession, input_dir: str, current: int = CURRENT_YEAR,
                                    previous: int = PREVIOUS_YEAR, k: int = TOP_K) -> DataFrame:
    """At most ``k`` cities per country by ordinal position; one-season cities
    keep their one mean as gap; a missing previous position is 0."""
    facts = _temperature_facts(spark, input_dir, years=(previous, current))
    return gap_ranking_from_facts(facts, current, previous, k, positional=True)
