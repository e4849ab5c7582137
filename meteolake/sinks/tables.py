"""Tables kept current by merging new rows into the partitions they touch.

A merge reads only the partitions its updates touch, resolves them with the
existing rows, stages the result inside the table's folder and then overwrites
exactly those partitions.  If the job dies while it replaces partitions, the next
merge first puts the staged rows in place, so no old row is lost.  Merges whose
resolution is idempotent (latest delivery wins, replace by key) can then be rerun
without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint
from meteolake.sources.tables import table_exists


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    # Small partitions share a task and large ones are split over several.
    (rows.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrites those partitions of the table at ``path`` that ``rows`` belong to, for rows that can be computed anew."""
    _replace_partitions(rows, path, partition_by)


def _staged(path: str) -> str:
    # Readers of the table skip names that begin with an underscore.
    return f"{path}/_merge"


def _stage(rows: DataFrame, path: str) -> None:
    # The marker file is written last, and shows that all rows are there.
    rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(_staged(path))


def finish_merge(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Puts the rows in place that a stopped merge had staged for the table at ``path``."""
    if table_exists(spark, f"{_staged(path)}/_SUCCESS"):
        rows = spark.read.parquet(_staged(path))
        if not rows.isEmpty():
            _replace_partitions(rows, path, partition_by)
            _stage(spark.createDataFrame([], rows.schema), path)


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, partition_by: Sequence[str],
                     resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrites the partitions of ``path`` touched by ``updates`` with
    ``resolve(existing rows of those partitions + updates)``.

    ``updates`` must have the table's columns, partition columns included.
    """
    partition_by = list(partition_by)
    finish_merge(spark, path, partition_by)
    existing = read_table_if_exists(spark, path)
    if existing is None:
        # There are no old rows to lose, so nothing is staged; if this stops, the merge can be rerun.
        _replace_partitions(resolve(updates), path, partition_by)
        return
    updates = checkpoint(updates)
    touched = updates.select(*partition_by).distinct()
    old = existing.join(touched, partition_by, "left_semi")
    merged = resolve(old.select(*updates.columns).unionByName(updates))
    _stage(merged, path)
    rows = spark.read.parquet(_staged(path))
    _replace_partitions(rows, path, partition_by)
    _stage(spark.createDataFrame([], rows.schema), path)


def latest_by(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolution keeping, per key, the row with the greatest ``order`` values."""
    def resolve(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys]
        best = F.max(F.struct(*order, *[c for c in rest if c not in order]))
        return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
    return resolve


def replace_groups(group_keys: Sequence[str], keys: Sequence[str],
                   version: str = "_version") -> Callable[[DataFrame], DataFrame]:
    """Resolution replacing whole groups: per ``group_keys``, only the rows of
    the newest ``version`` survive (so a key missing from a recomputed group
    is deleted), then one row per ``keys``."""
    def resolve(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*group_keys)
        kept = (df.withColumn("_newest", F.max(version).over(w))
                .where(F.col(version) == F.col("_newest")).drop("_newest"))
        return latest_by(keys, [version])(kept)
    return resolve
