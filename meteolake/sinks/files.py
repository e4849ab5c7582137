"""Report files: one JSON Lines file per result, in a folder of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Hadoop committer setting that suppresses the _SUCCESS marker file.
_NO_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_result(df: DataFrame, path: str, format: str = "json", single_file: bool = True,
                 mode: str = "errorifexists", sort_by: Sequence[str] = ()) -> None:
    """Writes ``df`` to a new folder ``path``.

    With ``single_file`` the rows pass through one final shuffle partition,
    so the upstream plan keeps its parallelism (``repartition(1)``, not
    ``coalesce(1)``, which would pull the whole plan into one task).  Report
    results are aggregates and small.  The default mode refuses to touch an
    existing folder; no ``_SUCCESS`` file is written.  ``sort_by`` orders
    the single file (sorting inside its one partition, which keeps the order
    in the file and needs no sampling job).
    """
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.format(format).mode(mode)
     .option(_NO_SUCCESS_MARKER, "false")
     .save(path))


def read_result(spark: SparkSession, path: str, schema: StructType, format: str = "json") -> DataFrame:
    """A written result read back with the report's schema."""
    return spark.read.format(format).schema(schema).load(path)
