"""Clear-sky day and month counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A local day is clear with at least this many clear readings, and a month
# qualifies with at least this many clear days.
MIN_CLEAR_HOURS = 18
MIN_CLEAR_DAYS = 15


def daily_condition_hours(facts: DataFrame) -> DataFrame:
    """``year, month, day, city, hours``: clear readings per city and local day."""
    return (facts.groupBy("year", "month", "day", "city")
            .agg(F.sum("is_clear").cast("long").alias("hours")))


def qualifying_months(daily: DataFrame, min_hours: int = MIN_CLEAR_HOURS,
                      min_days: int = MIN_CLEAR_DAYS) -> DataFrame:
    """``year, month, city, days``: months with at least ``min_days`` clear days."""
    return (daily.groupBy("year", "month", "city")
            .agg(F.count_if(F.col("hours") >= min_hours).alias("days"))
            .where(F.col("days") >= min_days))


def all_months_qualify(monthly: DataFrame, months: Sequence[int]) -> DataFrame:
    """``year, city`` where every month of ``months`` qualified (relational division)."""
    wanted = sorted(set(months))
    return (monthly.where(F.col("month").isin(wanted))
            .groupBy("year", "city").agg(F.count_distinct("month").alias("_n"))
            .where(F.col("_n") == len(wanted)).select("year", "city"))
