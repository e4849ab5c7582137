"""Current readings: the latest delivery of each (city, reading time).

The feed re-delivers rows and sends corrections with a later ``received_at``.
Every report works on the *current* reading of each city and instant, so
this module is the shared first stage of all batch jobs.

Plan shape: one scan (filters on the raw ``datetime`` text reach the Parquet
reader), one narrow projection that parses text to typed values before the
shuffle, and one hash aggregate on (city, ts_utc).  Deliveries are dealt by city
and UTC date, so that daily and monthly summaries of the readings find most of a
day in one task and send little on; even a city that sends a third of all rows
spreads over as many tasks as it has dates.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.cleaning import (
    clear_flag, decimal_value, finite, measure_problem, normalize_city, parse_utc_datetime,
    rescale_temperature, zero_to_null,
)

MEASURES = ("temperature", "pressure", "humidity")


def _fail_when(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Fail the job on the first row where ``bad`` holds.

    The check sits in a filter so the optimizer cannot prune it away.
    """
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def fail_when(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    return _fail_when(df, bad, message)


def prefilter_utc(observations: DataFrame, utc_from: str | None = None,
                  utc_until: str | None = None) -> DataFrame:
    """Keep raw rows whose ``datetime`` text lies in [utc_from, utc_until).

    The text is fixed-width ``yyyy-MM-dd HH:mm:ss``, so a string range is a
    time range and is pushed to the Parquet reader as row-group filters.
    """
    df = observations
    if utc_from is not None:
        df = df.where(F.col("datetime") >= F.lit(utc_from))
    if utc_until is not None:
        df = df.where(F.col("datetime") < F.lit(utc_until))
    return df


def current_readings(observations: DataFrame, measures: Iterable[str] = MEASURES,
                     condition: str | None = "flag", *, rescale: bool = True,
                     zero_is_missing: bool = True, on_error: str = "fail",
                     keep_received_at: bool = False,
                     utc_months: Iterable[int] | None = None) -> DataFrame:
    """Latest-received reading per (city, ts_utc), with typed measures.

    Columns: ``city`` (header '_' turned into spaces), ``ts_utc``
    (TIMESTAMP_NTZ), one double per measure in ``measures``, and
    ``is_clear`` (``condition="flag"``; ``"label"``: null without a
    description), ``weather_description`` (``"text"``), both (``"both"``) or
    neither (``None``).

    ``rescale`` divides temperatures above 400 by 1000; ``zero_is_missing``
    turns 0 into null.  ``on_error="fail"`` stops the job on a malformed
    datetime or measure cell of a current reading; ``"null"`` reads it as
    missing.  ``utc_months`` keeps only readings whose UTC month is listed;
    callers pass local months widened by one on each side.
    """
    measures = tuple(measures)
    ts = parse_utc_datetime("datetime")
    if on_error == "fail":
        ts = F.coalesce(ts, F.raise_error(F.concat(F.lit("malformed reading time: "), F.coalesce("datetime", F.lit("null"))))
                        .cast("timestamp_ntz"))
    # Texts are parsed once, in a step of their own, since what follows uses each value several times.
    obs = observations.withColumns({"ts_utc": ts, **{f"_{m}": decimal_value(m) for m in measures}})
    if on_error != "fail":
        obs = obs.where(F.col("ts_utc").isNotNull())
    if utc_months is not None:
        obs = obs.where(F.month("ts_utc").isin(sorted(set(utc_months))))

    values: dict[str, Column] = {m: F.when(finite(F.col(f"_{m}")), F.col(f"_{m}")) for m in measures}
    if on_error == "fail" and measures:
        values["_bad"] = reduce(or_, [measure_problem(m, values[m]) for m in measures])
    if condition in ("flag", "both"):
        values["is_clear"] = clear_flag("weather_description")
    if condition == "label":
        values["is_clear"] = F.when(F.col("weather_description") != "", clear_flag("weather_description"))
    if condition in ("text", "both"):
        values["weather_description"] = F.col("weather_description")

    # One max_by per column keeps every aggregation buffer fixed-width (for
    # numeric columns), so Spark plans a hash aggregate instead of a sort.
    # (city, ts_utc, received_at) identifies a delivery, so all columns come
    # from the same winning row.
    aggs = [F.max_by(name, "received_at").alias(name) for name in values]
    if keep_received_at:
        aggs.append(F.max("received_at").alias("received_at"))
    keyed = obs.select(normalize_city("city").alias("city"), "ts_utc", F.to_date("ts_utc").alias("_date"),
                       *(["received_at"] if aggs else []), *[c.alias(n) for n, c in values.items()])
    latest = keyed.repartition("city", "_date").groupBy("city", "_date", "ts_utc")
    latest = (latest.agg(*aggs) if aggs else latest.agg(F.count("*"))).select("city", "ts_utc", *values, *(
        ["received_at"] if keep_received_at else []))

    if "_bad" in values:
        latest = _fail_when(latest, F.col("_bad"), F.concat(
            F.lit("malformed measure cell for "), F.col("city"), F.lit(" at "),
            F.col("ts_utc").cast("string"))).drop("_bad")

    typed = {}
    for m in measures:
        v = F.col(m)
        if m == "temperature" and rescale:
            v = rescale_temperature(v)
        if zero_is_missing:
            v = zero_to_null(v)
        typed[m] = v
    if typed:
        latest = latest.withColumns(typed)
    return latest


def widen_months(months: Iterable[int]) -> list[int]:
    """UTC months that can hold a reading of the given local months.

    Zone offsets are under a day, so a local month's readings fall in the
    same UTC month or the one before or after it.
    """
    out = set()
    for m in months:
        out.update({(m - 2) % 12 + 1, m, m % 12 + 1})
    return sorted(out)
