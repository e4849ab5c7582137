"""Published reports kept up to date by change sets.

A state folder holds the per-city-day summary and the rows of all published
reports.  New deliveries touch some city-days: only those are summarized again
from the readings, and only the report groups they belong to are computed anew
and compared with the published rows.  What differs is returned and applied.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.cleaning import normalize_city
from meteolake.operators.daily import daily_summary
from meteolake.operators.dimension import city_dimension, localize
from meteolake.operators.readings import MEASURES, current_readings
from meteolake.plans.common import localized_facts
from meteolake.plans.publish import REPORT_COLUMNS, clear_sky_result, monthly_results, ranking_results, report_results
from meteolake.plans.reports import CURRENT_YEAR, PREVIOUS_YEAR
from meteolake.session import checkpoint, fresh_dir
from meteolake.sinks.tables import latest_by, merge_partitions, read_table_if_exists
from meteolake.sources.tables import read_city_zones, read_observations

KEYS = ["report", "year", "month", "country", "city"]
LAYOUT = dict(column.split() for column in REPORT_COLUMNS.split(", "))
VALUES = [name for name in LAYOUT if name not in KEYS]
# Relative difference up to which two numbers count as equal.
TOLERANCE = 1e-9
DAY = ["city", "year", "month", "day"]


def report_rows(results: dict[str, DataFrame]) -> DataFrame:
    """The rows of all ``results`` with the columns of every report, null where one has no such column."""
    frames = [df.select(F.lit(report).alias("report"), *[(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
                                                         for name, kind in LAYOUT.items()]) for report, df in results.items()]
    return reduce(DataFrame.unionByName, frames)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """``report, action`` and the columns of each row that must be inserted, updated or deleted to turn ``old`` into ``new``.

    Deleted rows keep their old values.
    """
    sides = (old.select(*KEYS, F.struct(*VALUES).alias("old"))
             .unionByName(new.select(*KEYS, F.struct(*VALUES).alias("new")), allowMissingColumns=True))
    # Grouping treats null keys as equal, which a join would not.
    pairs = sides.groupBy(*KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def same(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    action = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~reduce(lambda x, y: x & y, map(same, VALUES)), "update"))
    return (pairs.withColumn("action", action).where("action is not null").withColumn("row", F.coalesce("new", "old"))
            .select("report", "action", "year", "month", "country", "city", "row.*"))


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` (:func:`report_rows`) after ``changes`` (:func:`changed_rows`)."""
    marked = rows.withColumn("_change", F.lit(0)).unionByName(changes.withColumn("_change", F.lit(1)), allowMissingColumns=True)
    newest = latest_by(KEYS, ["_change"])(marked)
    return newest.where("action is null or action != 'delete'").select(*rows.columns)


def _replace(keys: list[str]):
    """Resolution in which rows marked ``newer`` replace those of the table."""
    return lambda rows: latest_by(keys, ["newer"])(rows).withColumn("newer", F.lit(0)).select(*rows.columns)


def _touched_days(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """``country`` and local day of every city-day that ``observations`` have readings of."""
    read = localize(current_readings(observations, (), None), city_dimension(zones))
    return read.select("country", *DAY).distinct()


def _summarize_days(spark: SparkSession, input_dir: str, days: DataFrame) -> DataFrame:
    """The day summaries of ``days`` from all deliveries, reading only the UTC dates around them."""
    date = F.make_date("year", "month", "day")
    bounds = days.agg(F.date_add(F.min(date), -1).cast("string"), F.date_add(F.max(date), 2).cast("string")).first()
    dates = F.transform(F.sequence(F.date_add(date, -1), F.date_add(date, 1)), lambda d: d.cast("string"))
    around = days.select(F.col("city").alias("_city"), F.explode(dates).alias("_date"))
    rows = read_observations(spark, input_dir).join(
        around.distinct(), (normalize_city("city") == F.col("_city")) & (F.substring("datetime", 1, 10) == F.col("_date")), "left_semi")
    facts = localized_facts(spark, input_dir, observations=rows, utc_from=bounds[0], utc_until=bounds[1])
    return daily_summary(facts.join(days.select(*DAY), DAY, "left_semi"), MEASURES)


def republish_changed_reports(spark: SparkSession, input_dir: str, state_dir: str | None = None,
                              since: str = "2017-04-20 00:00:00") -> DataFrame:
    """Brings published reports up to date after the deliveries received from ``since`` (UTC) on.

    Returns one row per difference: ``report, action`` (insert, update or
    delete) and the report's columns; deleted rows show their old values.  The
    changes are applied to the reports kept in ``state_dir``, so that a rerun
    returns none.  A new ``state_dir`` first gets the reports of all earlier
    deliveries.  After a crash, run the job again with the same ``since``.
    """
    state_dir = state_dir or fresh_dir(spark, "reports-state")
    days_path, rows_path = f"{state_dir}/days", f"{state_dir}/rows"
    observations, zones = read_observations(spark, input_dir), read_city_zones(spark, input_dir)
    later = F.col("received_at") >= F.lit(datetime.fromisoformat(since).replace(tzinfo=timezone.utc))

    def put(path: str, rows: DataFrame, newer: int, partition_by: list[str], keys: list[str]) -> None:
        merge_partitions(spark, path, rows.withColumn("newer", F.lit(newer)), partition_by, _replace(keys))

    if read_table_if_exists(spark, rows_path) is None:
        facts = localized_facts(spark, input_dir, observations=observations.where(~later))
        put(days_path, daily_summary(facts, MEASURES), 0, ["year", "month"], DAY)
        first = report_rows(report_results(spark.read.parquet(days_path).drop("newer")))
        put(rows_path, first.withColumn("deleted", F.lit(False)), 0, ["report"], KEYS)

    touched = checkpoint(_touched_days(observations.where(later), zones))
    if touched.isEmpty():
        return spark.createDataFrame([], changed_rows(*[spark.read.parquet(rows_path)] * 2).schema)
    put(days_path, _summarize_days(spark, input_dir, touched), 1, ["year", "month"], DAY)
    days = spark.read.parquet(days_path).drop("newer")
    published = spark.read.parquet(rows_path).where("not deleted").drop("newer", "deleted")

    ranked = touched.where(F.col("year").isin(PREVIOUS_YEAR, CURRENT_YEAR))
    old, new = [], {}
    for compute, groups, keys in ((clear_sky_result, touched, ["city", "year"]), (monthly_results, touched, ["country", "year", "month"]),
                                  (ranking_results, ranked, ["country"])):
        groups = groups.select(*keys).distinct()
        results = compute(days.join(groups, keys, "left_semi"))
        new |= results
        old.append(published.where(F.col("report").isin(*results)).join(groups, keys, "left_semi"))
    changes = checkpoint(changed_rows(reduce(DataFrame.unionByName, old), report_rows(new)))
    put(rows_path, changes.withColumn("deleted", F.col("action") == "delete").drop("action"), 1, ["report"], KEYS)
    return changes.select("report", "action", *LAYOUT)
