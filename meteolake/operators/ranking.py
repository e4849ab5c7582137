"""Ranks, top-k and ranked lists within groups.

Rows are range-partitioned by group and value, each task numbers its own range,
and the counts of earlier ranges are carried over.  A group that holds most
rows, or one very common value, is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.prefix import running_total
from meteolake.session import checkpoint


def _number(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: 1, 2, 3... in ``order`` within ``partition``."""
    # Written out, since ranges drawn anew for another branch of the plan would differ.
    ranges = checkpoint(df.repartitionByRange(*partition, *order).withColumn("_range", F.spark_partition_id()))
    return (running_total(ranges, partition, F.col("_range"), order, F.lit(1), name)
            .withColumn(name, (F.col(name) + 1).cast("int")).drop("_range"))


def rank_dense(df: DataFrame, partition: Sequence[str], by: str, name: str = "position") -> DataFrame:
    """Descending dense rank of ``by``: ties share a position, no gaps."""
    df = checkpoint(df)
    values = _number(df.select(*partition, by).distinct(), partition, [F.col(by).desc()], name)
    return df.join(values, [*partition, by])


def rank_ordinal(df: DataFrame, partition: Sequence[str], by: str, tiebreak: str,
                 name: str = "position") -> DataFrame:
    """Position 1, 2, 3... by ``by`` descending, ties ordered by ``tiebreak`` ascending."""
    return _number(df, partition, [F.col(by).desc(), F.col(tiebreak).asc()], name)


def top_k_per_group(df: DataFrame, partition: Sequence[str], by: str, k: int = 3,
                    ties: str = "dense", tiebreak: str | None = None,
                    name: str = "position") -> DataFrame:
    """First ``k`` dense ranks (``ties="dense"``) or first ``k`` rows (``"ordinal"``)."""
    if ties == "dense":
        ranked = rank_dense(df, partition, by, name)
    else:
        ranked = rank_ordinal(df, partition, by, tiebreak, name)
    return ranked.where(F.col(name) <= k)


def collect_ranked_lists(ranked: DataFrame, partition: Sequence[str], item: str,
                         position: str = "position", name: str = "items") -> DataFrame:
    """One array of ``item`` per group, in ascending ``position``."""
    return (ranked.groupBy(*partition)
            .agg(F.sort_array(F.collect_list(F.struct(position, item))).alias("_pairs"))
            .select(*partition, F.transform("_pairs", lambda p: p[item]).alias(name)))


def explode_ranked_lists(lists: DataFrame, col: str = "items", item: str = "item",
                         position: str = "position") -> DataFrame:
    """Flattens each list into rows numbered from 1."""
    keys = [c for c in lists.columns if c != col]
    return (lists.select(*keys, F.posexplode(col).alias("_pos", item))
            .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos"))


def compare_ranks(current: DataFrame, previous: DataFrame, keys: Sequence[str],
                  position: str = "position", absent: str = "drop") -> DataFrame:
    """Attaches each row's ``lastPosition`` from ``previous``.

    ``absent="drop"`` removes rows missing in ``previous``; ``"zero"`` keeps
    them with position 0.
    """
    prev = previous.select(*keys, F.col(position).alias("lastPosition"))
    if absent == "drop":
        return current.join(prev, list(keys), "inner")
    return (current.join(prev, list(keys), "left")
            .withColumn("lastPosition", F.coalesce("lastPosition", F.lit(0)).cast("int")))
