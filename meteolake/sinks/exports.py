"""Exports of report results for a wide-column store (cells) and a document
store (JSON documents).  Both are plain DataFrames any writer can save."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(keys: Sequence[str]) -> Column:
    """An unambiguous text key: the key values as a JSON array of strings."""
    return F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))


def export_cells(df: DataFrame, table: str, family: str, keys: Sequence[str],
                 exclude: Sequence[str] = ()) -> DataFrame:
    """``table, row_key, family, qualifier, value``: one cell per row and non-null column."""
    cols = [c for c in df.columns if c not in exclude]
    as_text = df.select(row_key(keys).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in cols])
    cells = as_text.unpivot("row_key", cols, "qualifier", "value").where(F.col("value").isNotNull())
    return cells.select(F.lit(table).alias("table"), "row_key", F.lit(family).alias("family"),
                        "qualifier", "value")


def export_documents(df: DataFrame, collection: str, keys: Sequence[str]) -> DataFrame:
    """``collection, _id, document``: each row as a JSON object keyed by ``keys``."""
    return df.select(F.lit(collection).alias("collection"), row_key(keys).alias("_id"),
                     F.to_json(F.struct(*df.columns)).alias("document"))
