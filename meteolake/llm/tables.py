"""Reading the corpus tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, through Spark's reader so any store works."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
