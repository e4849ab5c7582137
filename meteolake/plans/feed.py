"""How the raw feed was delivered: cell quality, repeats, corrections, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.cleaning import (
    CLEAR_SKY, blank_text, measure_problem, normalize_city, parse_decimal, parse_utc_datetime,
)
from meteolake.functions.calendar import epoch_micros
from meteolake.sources.tables import read_observations

NUMERIC = ("temperature", "pressure", "humidity")
TEXT = ("weather_description",)
LATE_HOURS = 24


def _near_clear(c) -> F.Column:
    """Text that is not the clear condition but equals it after trimming,
    collapsing white space (no-break space included) and folding case."""
    folded = F.lower(F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " ")))
    return c.isNotNull() & (c != CLEAR_SKY) & (folded == CLEAR_SKY)


def observation_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and measure: null, blank, zero, rescaled and malformed cells of the raw feed.

    One aggregate over the feed computes every count for all four measures;
    only the small per-city result is unpivoted.
    """
    obs = read_observations(spark, input_dir)
    aggs = [F.count(F.lit(1)).alias("cells")]
    for m in NUMERIC + TEXT:
        c = F.col(m)
        v = parse_decimal(c)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__null"),
            F.count_if(c.isNotNull() & blank_text(c)).alias(f"{m}__empty"),
            F.count_if(v == 0).alias(f"{m}__zero"),
            F.count_if(v > 400 if m == "temperature" else F.lit(False)).alias(f"{m}__scaled"),
            F.count_if(measure_problem(c) if m in NUMERIC else _near_clear(c)).alias(f"{m}__malformed"),
        ]
    per_city = obs.groupBy(normalize_city("city").alias("city")).agg(*aggs)
    stack = ", ".join(
        f"'{m}', `{m}__null`, `{m}__empty`, `{m}__zero`, `{m}__scaled`, `{m}__malformed`"
        for m in NUMERIC + TEXT)
    return per_city.selectExpr(
        "city", "cells",
        f"stack({len(NUMERIC + TEXT)}, {stack}) AS (measure, null_cells, empty_cells, zero_cells, scaled_cells, malformed_cells)"
    ).select("city", "measure", "cells", "null_cells", "empty_cells", "zero_cells", "scaled_cells",
             "malformed_cells")


def _distinct_rows(obs: DataFrame) -> DataFrame:
    """Distinct delivered rows with their number of copies."""
    return obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("copies"))


def _lag_hours(received_at: str = "received_at", datetime: str = "datetime") -> F.Column:
    return (F.unix_micros(F.col(received_at)) - epoch_micros(parse_utc_datetime(datetime))) / 3.6e9


def delivery_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city: rows, distinct rows, readings, corrected readings, late rows and the largest lag."""
    obs = read_observations(spark, input_dir)
    distinct = _distinct_rows(obs).withColumn("lag", _lag_hours())
    per_reading = (distinct.groupBy("city", "datetime")
                   .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                        F.count_if(F.col("lag") > LATE_HOURS).alias("late"),
                        F.max("lag").alias("max_lag")))
    return (per_reading.groupBy(normalize_city("city").alias("city"))
            .agg(F.sum("rows").cast("long").alias("rows"), F.sum("versions").cast("long").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("versions") > 1).alias("corrected_readings"),
                 F.sum("late").cast("long").alias("late_rows"), F.max("max_lag").alias("max_lag_hours")))


def corrected_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings delivered with differing rows: versions, first and last delivery, winning raw values."""
    obs = read_observations(spark, input_dir)
    # Dealt once, all deliveries of a reading are in one task, for both steps that follow.
    distinct = obs.repartition("city", "datetime").distinct()
    values = F.struct("received_at", "temperature", "pressure", "humidity", "weather_description")
    return (distinct.groupBy("city", "datetime")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.max_by(values, F.struct("received_at", "temperature", "pressure", "humidity",
                                           "weather_description")).alias("w"))
            .where(F.col("versions") > 1)
            .select(normalize_city("city").alias("city"), parse_utc_datetime("datetime").alias("ts_utc"),
                    "versions", "first_received", "last_received", "w.temperature", "w.pressure",
                    "w.humidity", "w.weather_description"))
