"""The observation feed as a stream with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources.tables import FEED_SCHEMA


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New feed files of ``path``, a folder or a pattern, as a stream of raw rows."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str, foreach_batch) -> None:
    """Processes everything available now, then stops.  Progress is kept in
    ``checkpoint_dir``; running again later picks up only new files."""
    (stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
     .foreachBatch(foreach_batch).start().awaitTermination())
