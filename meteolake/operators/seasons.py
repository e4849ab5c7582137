"""Seasonal midday temperature means and the summer-winter gap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Season 1 is local January to April, season 2 local June to September.
SEASONS: Mapping[int, tuple[int, ...]] = {1: (1, 2, 3, 4), 2: (6, 7, 8, 9)}
# "Midday" is local hours 12 to 15 inclusive (four hourly samples).
MIDDAY_HOURS = (12, 15)


def season_of(month: Column, seasons: Mapping[int, Sequence[int]] = SEASONS) -> Column:
    expr = None
    for label, months in seasons.items():
        cond = month.isin(list(months))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_seasons(df: DataFrame, seasons: Mapping[int, Sequence[int]] = SEASONS) -> DataFrame:
    """Adds ``season``; rows of months in no season are dropped."""
    return df.withColumn("season", season_of(F.col("month"), seasons)).where(F.col("season").isNotNull())


def filter_calendar(df: DataFrame, years: Sequence[int] | None = None,
                    months: Sequence[int] | None = None,
                    hours: tuple[int, int] | None = MIDDAY_HOURS) -> DataFrame:
    """Year, month and inclusive hour range predicate on local calendar fields."""
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    if hours is not None:
        df = df.where(F.col("hour").between(hours[0], hours[1]))
    return df


def season_means(facts: DataFrame, seasons: Mapping[int, Sequence[int]] = SEASONS,
                 hours: tuple[int, int] = MIDDAY_HOURS, years: Sequence[int] | None = None) -> DataFrame:
    """``year, country, city, season, mean`` of midday temperatures, pooled over readings."""
    months = sorted({m for ms in seasons.values() for m in ms})
    df = filter_calendar(facts.where(F.col("temperature").isNotNull()), years, months, hours)
    df = label_seasons(df, seasons)
    return (df.groupBy("year", "country", "city", "season")
            .agg(F.avg("temperature").alias("mean")))


def exact(value: Column) -> Column:
    """A reading as a decimal, so that sums don't depend on the order of rows.

    Readings of 10^12 and more, which no sensor sends, count as missing.
    """
    return value.try_cast("decimal(24,12)")


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("decimal(24,12)") / n.cast("decimal(10,0)"))


def exact_mean(value: Column) -> Column:
    """Mean of a reading; groups with equal means get equal numbers."""
    return _mean(F.sum(exact(value)), F.count(exact(value))).cast("double")


def exact_gap(total1: Column, n1: Column, total2: Column, n2: Column, unpaired: str = "drop") -> Column:
    """The distance of two means given as sums and counts.

    Both means are brought to one fraction that is divided once, so equal gaps
    of different means get equal numbers.  Without one of the means the gap is
    null (``unpaired="drop"``) or the other mean (``"keep"``).
    """
    n1, n2 = n1.cast("decimal(10,0)"), n2.cast("decimal(10,0)")
    t1, t2 = total1.cast("decimal(24,12)"), total2.cast("decimal(24,12)")
    gap = F.when((n1 > 0) & (n2 > 0), F.abs(t2 * n1 - t1 * n2) / (n1 * n2)).cast("double")
    if unpaired == "drop":
        return gap
    return F.coalesce(gap, _mean(total1, n1).cast("double"), _mean(total2, n2).cast("double"))


def season_gap(means: DataFrame, keys: Sequence[str] = ("year", "country", "city"),
               unpaired: str = "drop") -> DataFrame:
    """``keys, gap``: |season 2 mean - season 1 mean|.

    ``unpaired="drop"`` removes keys with one season only; ``"keep"`` gives
    them the one mean present as their gap.  The two seasons are paired by a
    pivot (one aggregate), not a self-join.
    """
    wide = (means.groupBy(*keys)
            .agg(F.max(F.when(F.col("season") == 1, F.col("mean"))).alias("s1"),
                 F.max(F.when(F.col("season") == 2, F.col("mean"))).alias("s2")))
    paired = F.abs(F.col("s2") - F.col("s1"))
    if unpaired == "drop":
        return wide.where(F.col("s1").isNotNull() & F.col("s2").isNotNull()).select(
            *keys, paired.alias("gap"))
    return wide.select(*keys, F.coalesce(paired, F.col("s1"), F.col("s2")).alias("gap"))


def season_gaps_from_facts(facts: DataFrame, seasons: Mapping[int, Sequence[int]] = SEASONS,
                           hours: tuple[int, int] = MIDDAY_HOURS, years: Sequence[int] | None = None,
                           unpaired: str = "drop") -> DataFrame:
    """``year, country, city, gap`` straight from readings in one aggregation.

    Each season's mean covers that season's readings only, so the pooled means
    and their pairing need a single shuffle instead of two.
    """
    months = sorted({m for ms in seasons.values() for m in ms})
    df = filter_calendar(facts.where(F.col("temperature").isNotNull()), years, months, hours)
    season = season_of(F.col("month"), seasons)
    value = {label: exact(F.when(season == label, F.col("temperature"))) for label in sorted(seasons)}
    wide = df.groupBy("year", "country", "city").agg(
        *[f(v).alias(f"{name}{label}") for label, v in value.items() for name, f in (("total", F.sum), ("n", F.count))])
    first, second = value
    gap = exact_gap(F.col(f"total{first}"), F.col(f"n{first}"), F.col(f"total{second}"), F.col(f"n{second}"), unpaired)
    return wide.select("year", "country", "city", gap.alias("gap")).where("gap is not null")
