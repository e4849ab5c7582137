"""The input tables, read with declared schemas (no inference).

All readers take a folder or file path; any Hadoop URI works.  A folder
``<dir>`` holding ``<name>.parquet`` for each table is the usual layout.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw observation feed: every measure cell is text as delivered.
FEED_SCHEMA = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("pressure", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CITY_ZONES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

CITY_ATTRIBUTES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

SCHEMAS = {
    "observations": FEED_SCHEMA,
    "city_zones": CITY_ZONES_SCHEMA,
    "city_attributes": CITY_ATTRIBUTES_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One input table of ``input_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "observations")


def read_city_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "city_zones")


def read_city_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "city_attributes")


def read_gazetteer(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "gazetteer")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
