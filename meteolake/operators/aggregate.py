"""Grouped statistics.  Every aggregate here is algebraic, so Spark combines
partial results map-side and a hot group never reaches one task whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def statistics(col: str, prefix: str = "") -> list[Column]:
    """mean, min, max and sample standard deviation (null for one value)."""
    c = F.col(col)
    return [F.avg(c).alias(f"{prefix}mean"), F.min(c).alias(f"{prefix}min"),
            F.max(c).alias(f"{prefix}max"), F.stddev_samp(c).alias(f"{prefix}stddev")]


def group_statistics(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``keys, mean, min, max, stddev`` of ``col`` over non-null values, in one pass."""
    return (df.where(F.col(col).isNotNull()).groupBy(*keys)
            .agg(*statistics(col)))


def group_mean(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return group_statistics(df, keys, col).select(*keys, "mean")


def group_extrema(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return group_statistics(df, keys, col).select(*keys, "min", "max")


def group_stddev(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return group_statistics(df, keys, col).select(*keys, "stddev")


def measure_statistics(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Statistics of several measures per group, one row per (measure, group).

    All measures are aggregated in a single pass over the readings (one
    shuffle of partial aggregates); only the small result is unpivoted.
    Groups where a measure has no value have no row for that measure.
    """
    aggs = []
    for m in measures:
        aggs += statistics(m, prefix=f"{m}__")
        aggs.append(F.count(m).alias(f"{m}__n"))
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"),
                 *[F.col(f"{m}__{s}").alias(s) for s in ("mean", "min", "max", "stddev")])
        for m in measures]))
    return (wide.select(*keys, rows.alias("_m"))
            .where(F.col("_m.n") > 0)
            .select(F.col("_m.measure").alias("measure"), *keys,
                    *[F.col(f"_m.{s}").alias(s) for s in ("mean", "min", "max", "stddev")]))
