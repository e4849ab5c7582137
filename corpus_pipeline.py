"""Preparing a corpus for training: each stage reads what the one before it kept.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.lines import without_repeated_lines
from meteolake.llm.mixing import mixed_documents
from meteolake.llm.packing import pack_documents
from meteolake.llm.simhash import group_near_duplicates
from meteolake.llm.tables import DOCUMENT_COLUMNS, read_table
from meteolake.llm.toxicity import without_toxic
from meteolake.session import build_session, fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the lines that an earlier one holds."""
    return without_repeated_lines(docs).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates by SimHash, the one with the smallest doc_id.

    Documents with a null doc_id are no one's duplicate.
    """
    others = (group_near_duplicates(docs, shingle_words=4, max_distance=4).where("doc_id != component_id")
              .select(F.col("doc_id").alias("_id")))
    return docs.select(*DOCUMENT_COLUMNS).join(others, F.col("doc_id") == F.col("_id"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("SimHash near-dedup", drop_near_duplicates),
          ("mixing sources", mix), ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
