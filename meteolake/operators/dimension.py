"""The city dimension (country and time zone of each city) and the join
that attaches it to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.calendar import calendar_fields, to_local_time
from meteolake.functions.cleaning import normalize_city
from meteolake.operators.readings import fail_when


def city_dimension(zones: DataFrame) -> DataFrame:
    """One ``city, country, timezone`` row per city; exact repeats collapse.

    A city listed with two different countries or zones fails the job,
    naming the city.  Names compare exactly.
    """
    agg = (zones.groupBy("city")
           .agg(F.min("country").alias("country"), F.max("country").alias("_country2"),
                F.min("timezone").alias("timezone"), F.max("timezone").alias("_timezone2"),
                F.count_distinct(F.struct("country", "timezone")).alias("_entries")))
    agg = fail_when(agg, F.col("_entries") > 1,
                    F.concat(F.lit("conflicting city dimension entries for city: "), F.col("city")))
    return agg.select("city", "country", "timezone")


def observed_cities(observations: DataFrame) -> DataFrame:
    """Distinct city names of the feed, with '_' turned into spaces."""
    return observations.select(normalize_city("city").alias("city")).distinct()


def require_cities(cities: DataFrame, dim: DataFrame, what: str = "city dimension") -> DataFrame:
    """``dim``, failing the job on the first city of ``cities`` it lacks, naming it."""
    marked = dim.withColumn("_in_dim", F.lit(True))
    joined = marked.join(cities.select("city"), "city", "full")
    checked = fail_when(joined, F.col("_in_dim").isNull(),
                        F.concat(F.lit(f"city missing from {what}: "), F.col("city")))
    return checked.select(*dim.columns)


def enrich_with_city(readings: DataFrame, dim: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Adds ``country`` and ``timezone`` by city name.

    Spark broadcasts the dimension if its size allows.  A reading city absent from the dimension
    fails the job naming it (``on_unknown="fail"``) or is dropped
    (``"drop"``).
    """
    if on_unknown == "drop":
        return readings.join(dim, "city", "inner")
    joined = readings.join(dim, "city", "left")
    return fail_when(joined, F.col("timezone").isNull() & F.col("country").isNull(),
                     F.concat(F.lit("city missing from city dimension: "), F.col("city")))


def localize(readings: DataFrame, dim: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Readings with ``country, timezone, ts_local, year, month, day, hour``."""
    df = enrich_with_city(readings, dim, on_unknown)
    df = df.withColumn("ts_local", to_local_time("ts_utc", "timezone"))
    return calendar_fields(df)
