"""Wide measure files and the city file as lines of text.

Every measure file has its own header, so which city a cell belongs to depends
on the file.  Each line is therefore joined with the header of its file before
its cells become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.cleaning import clear_flag, normalize_city, parse_decimal, parse_utc_datetime
from meteolake.operators.readings import MEASURES
from meteolake.sources.lines import numbered_lines, split_cells
from meteolake.sources.tables import table_exists, table_path

CONDITION_FOLDER = "weather_description"
CITY_FOLDER = "city_attributes"
_BROADCAST_CHARS = 16 << 20


def measure_file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """``folder, file, line, text`` of all input files.

    They lie in a table ``input_files`` with these columns, or as CSV files in
    one folder a measure and one for the city file.
    """
    path = table_path(input_dir, "input_files")
    if table_exists(spark, path):
        return spark.read.parquet(path).select("folder", "file", F.col("line").cast("int").alias("line"), "text")
    return numbered_lines(spark, [f"{input_dir.rstrip('/')}/{f}" for f in (*MEASURES, CONDITION_FOLDER, CITY_FOLDER)])


def headers(lines: DataFrame) -> DataFrame:
    """``folder, file, cities`` of every measure file: the names in its header, with '_' as space."""
    cells = split_cells(F.col("text"))
    return (lines.where((F.col("line") == 1) & F.col("folder").isin(*MEASURES, CONDITION_FOLDER))
            .select("folder", "file", F.transform(F.slice(cells, 2, F.size(cells)), normalize_city).alias("cities")))


def measure_lines(lines: DataFrame) -> DataFrame:
    """``folder, file, line, datetime, cells`` of every measure line below a header; ``cells`` follow the time."""
    cells = split_cells(F.col("text"))
    return (lines.where((F.col("line") > 1) & F.col("folder").isin(*MEASURES, CONDITION_FOLDER))
            .select("folder", "file", "line", cells.alias("cells"))
            .select("folder", "file", "line", F.col("cells")[0].alias("datetime"), F.slice("cells", 2, F.size("cells")).alias("cells")))


def measure_cells(lines: DataFrame, body: DataFrame) -> DataFrame:
    """One row per cell of ``body`` (from :func:`measure_lines`): its other columns, ``city`` and ``value``.

    Cells beyond the header's last city belong to none and are left out;
    cities beyond a line's last cell have a null value.
    """
    names = headers(lines)
    # One header a file; they are sent to every task only while they are small.
    chars = names.agg(F.sum(F.aggregate("cities", F.lit(0), lambda a, c: a + F.length(c)))).first()[0]
    if (chars or 0) <= _BROADCAST_CHARS:
        names = F.broadcast(names)
    kept = [c for c in body.columns if c != "cells"]
    return (body.join(names, ["folder", "file"])
            .select(*kept, F.inline(F.arrays_zip(F.col("cities").alias("city"), F.col("cells").alias("value"))))
            .where("city is not null"))


def file_readings(lines: DataFrame) -> DataFrame:
    """``city, ts_utc``, one number per measure and ``is_clear``: the files of all measures put together.

    Lines whose time is malformed are left out, malformed numbers are null.
    Where a measure has differing cells for one city and time, the greatest
    counts, so the order of files, lines and columns doesn't matter.
    """
    timed = measure_lines(lines).withColumn("ts_utc", parse_utc_datetime("datetime")).where("ts_utc is not null")
    cells = measure_cells(lines, timed.select("folder", "file", "ts_utc", "cells"))
    number = lambda m: F.max(F.when(F.col("folder") == m, parse_decimal("value"))).alias(m)
    clear = F.max(F.when(F.col("folder") == CONDITION_FOLDER, clear_flag("value")))
    return cells.groupBy("city", "ts_utc").agg(*[number(m) for m in MEASURES], F.coalesce(clear, F.lit(0)).alias("is_clear"))


def city_lines(lines: DataFrame) -> DataFrame:
    """``city, latitude, longitude`` of every line of the city file, read by position; null unless a finite number."""
    cells = split_cells(F.col("text"))
    return (lines.where((F.col("folder") == CITY_FOLDER) & (F.col("line") > 1)).select(cells.alias("c"))
            .select(F.col("c")[0].alias("city"), parse_decimal(F.get("c", F.lit(1))).alias("latitude"),
                    parse_decimal(F.get("c", F.lit(2))).alias("longitude")))
