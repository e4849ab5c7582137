"""Text files as numbered lines, and lines of comma-separated cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint

# A cell and the comma after it; in quotes it may hold commas and doubled quotes.
_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``folder, file, line, text`` of every line of the files in ``paths``; lines count from 1 in each file.

    Several tasks may read one large file.  Row ids rise by one within the
    block a task reads, and the line counts of the file's earlier blocks are
    added.
    """
    meta = F.col("_metadata")
    # Written out, since blocks drawn anew for another branch of the plan could differ.
    lines = checkpoint(spark.read.text(paths).select(
        F.element_at(F.split(meta["file_path"], "/"), -2).alias("folder"), meta["file_name"].alias("file"),
        meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("text")))
    blocks = lines.groupBy("folder", "file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("folder", "file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    return (lines.join(blocks.select("folder", "file", "block", shift.alias("shift")), ["folder", "file", "block"])
            .select("folder", "file", (F.col("id") + F.col("shift")).cast("int").alias("line"), "text"))


def split_cells(text: Column) -> Column:
    """The cells of a line, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_CELL), F.lit(1))
    inner = lambda c: F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    unquoted = F.transform(found, lambda c: F.when(c.startswith('"') & c.endswith('"') & (F.length(c) > 1), inner(c)).otherwise(c))
    return F.when(F.contains(text, F.lit('"')), unquoted).otherwise(F.split(text, ","))
