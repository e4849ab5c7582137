"""Running totals within groups that may each hold a large part of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str | Sequence[str], chunk: Column, order: Sequence[str | Column], value: Column,
                  out: str = "before") -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's earlier rows.

    ``chunk`` cuts each group into consecutive ranges of ``order``.  Only a
    chunk is ever sorted in one task; totals are carried between chunks
    through a table with one row per group and chunk.
    """
    group = [group] if isinstance(group, str) else list(group)
    df = df.withColumns({"_chunk": chunk, "_value": value})
    totals = df.groupBy(*group, "_chunk").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*group, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(carried, [*group, "_chunk"])
            .withColumn(out, F.col("_carried") + F.col("_within"))
            .drop("_chunk", "_value", "_within", "_carried"))
