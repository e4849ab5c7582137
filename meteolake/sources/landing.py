"""Landing the raw feed as a typed table, with unparseable rows set aside.

Landing keeps every distinct delivery (exact re-deliveries land once) and
changes no values: measures are read as decimal numbers without rescaling,
zeros are kept, blank cells become null.  A row whose reading time does not
parse, or whose non-blank measure text is not a finite decimal number, goes
to the quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.cleaning import decimal_value, finite, measure_problem, normalize_city, parse_utc_datetime
from meteolake.session import stored
from meteolake.sources.tables import read_observations

MEASURES = ("temperature", "pressure", "humidity")
LANDED_COLUMNS = ["city", "ts_utc", "temperature", "pressure", "humidity", "weather_description",
                  "received_at"]


def typed_deliveries(raw: DataFrame) -> DataFrame:
    """Raw feed rows with a ``reason`` column (empty when the row parses) and typed values.

    Columns: the landed columns, ``ts_date`` (UTC date, the partition key),
    ``reason`` and, if there is one, the ``raw`` row.
    """
    # Texts are parsed once, in a step of their own, since what follows uses each value several times.
    parsed = raw.withColumns({"_ts": parse_utc_datetime("datetime"), **{f"_{m}": decimal_value(m) for m in MEASURES}})
    values = {m: F.when(finite(F.col(f"_{m}")), F.col(f"_{m}")) for m in MEASURES}
    problems = [F.when(F.col("_ts").isNull(), F.lit("malformed datetime"))]
    problems += [F.when(measure_problem(m, values[m]), F.lit(f"malformed {m}")) for m in MEASURES]
    return parsed.withColumn("reason", F.concat_ws("; ", *problems)).select(
        normalize_city("city").alias("city"), F.col("_ts").alias("ts_utc"), *[v.alias(m) for m, v in values.items()],
        "weather_description", "received_at", "reason",
        F.when(F.col("reason") != "", F.struct(*raw.columns)).alias("raw"), F.to_date("_ts").alias("ts_date"))


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantined) rows of :func:`typed_deliveries`."""
    landed = typed.where(F.col("reason") == "").select(*LANDED_COLUMNS, "ts_date")
    quarantined = typed.where(F.col("reason") != "").select("raw.*", "reason")
    return landed, quarantined


def split_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantined) for distinct raw rows."""
    return split_typed(typed_deliveries(raw.distinct()))


def land_feed(raw: DataFrame, landing_dir: str, quarantine_dir: str) -> None:
    """Writes the landed table partitioned by UTC date, replacing any earlier
    landing of the same folder, and the quarantine beside it.

    Rows are dealt by date before the write, small dates together and large
    ones over several tasks and files.
    """
    landed, quarantined = split_typed(stored(typed_deliveries(raw.distinct()), "typed-deliveries"))
    (landed.hint("rebalance", F.col("ts_date")).write.mode("overwrite")
     .partitionBy("ts_date").parquet(landing_dir))
    quarantined.write.mode("overwrite").parquet(quarantine_dir)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.parquet(landing_dir).select(*LANDED_COLUMNS)


def land_observations_into(spark: SparkSession, input_dir: str, landing_dir: str,
                           quarantine_dir: str) -> DataFrame:
    """Lands ``input_dir``'s feed and returns the landed table read back."""
    land_feed(read_observations(spark, input_dir), landing_dir, quarantine_dir)
    return read_landed(spark, landing_dir)
