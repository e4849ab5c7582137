"""Row-level preparation steps as DataFrame functions.

Each wraps one column expression of :mod:`meteolake.functions` so a pipeline
can be written step by step; the fact builder in
:mod:`meteolake.operators.readings` fuses the same expressions into one
projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.calendar import calendar_fields, to_local_time as local_time_expr
from meteolake.functions.cleaning import (
    CLEAR_SKY, RESCALE_ABOVE, RESCALE_DIVISOR, clear_flag, measure_problem, normalize_city,
    parse_decimal, parse_utc_datetime, rescale_temperature,
)
from meteolake.operators.readings import fail_when


def normalize_city_names(df: DataFrame, col: str = "city") -> DataFrame:
    """Turns each '_' of ``col`` into a space; no trimming or case folding."""
    return df.withColumn(col, normalize_city(col))


def flag_condition(df: DataFrame, col: str = "weather_description", equals: str = CLEAR_SKY,
                   name: str = "flag") -> DataFrame:
    """Adds ``name``: 1 on an exact, case-sensitive match, else 0 (null included)."""
    return df.withColumn(name, clear_flag(col, equals))


def repair_scale(df: DataFrame, col: str = "value", above: float = RESCALE_ABOVE,
                 divisor: float = RESCALE_DIVISOR) -> DataFrame:
    """Divides values above ``above`` by ``divisor``, once."""
    return df.withColumn(col, rescale_temperature(F.col(col), above, divisor))


def drop_missing(df: DataFrame, col: str = "value", zero_is_missing: bool = True) -> DataFrame:
    """Removes null readings, and zeros too when ``zero_is_missing``."""
    keep = F.col(col).isNotNull()
    if zero_is_missing:
        keep = keep & (F.col(col) != 0)
    return df.where(keep)


def filter_months(df: DataFrame, months: Sequence[int] = (2, 3, 4), col: str = "month") -> DataFrame:
    return df.where(F.col(col).isin(sorted(set(months))))


def parse_measurements(df: DataFrame, col: str = "raw", on_error: str = "fail",
                       name: str = "value") -> DataFrame:
    """Adds ``name``: decimal text as double; null or blank is missing.

    ``on_error="fail"`` stops the job on other text, ``"null"`` reads it as missing.
    """
    out = df.withColumn(name, parse_decimal(col))
    if on_error == "fail":
        out = fail_when(out, measure_problem(col), F.concat(F.lit("malformed measure cell: "), F.col(col)))
    return out


def parse_timestamps(df: DataFrame, col: str = "datetime", on_error: str = "fail",
                     name: str = "ts_utc") -> DataFrame:
    """Replaces ``col`` by ``name``: ``yyyy-MM-dd HH:mm:ss`` UTC text as TIMESTAMP_NTZ."""
    ts = parse_utc_datetime(col)
    out = df
    if on_error == "fail":
        out = fail_when(out, ts.isNull(), F.concat(F.lit("malformed reading time: "),
                                                   F.coalesce(F.col(col), F.lit("null"))))
    return out.withColumn(name, ts).drop(col) if name != col else out.withColumn(name, ts)


def to_local_time(df: DataFrame, ts: str = "ts_utc", zone: str = "timezone",
                  name: str = "ts_local") -> DataFrame:
    """Adds each row's wall-clock time in its own zone, daylight saving applied."""
    return df.withColumn(name, local_time_expr(ts, zone))


def add_calendar_fields(df: DataFrame, ts: str = "ts_local") -> DataFrame:
    """Adds ``year, month, day, hour`` of ``ts``."""
    return calendar_fields(df, ts)


def order_report(df: DataFrame, *by: str) -> DataFrame:
    """Global sort of a (small) report result for presentation."""
    return df.orderBy(*by)
