"""Batch jobs that write: landing the feed, merging deliveries into the
current-readings table, publishing the reports and exporting them to stores.

Every job takes an output folder; without one it writes to a fresh folder
under the session's checkpoint folder and returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.readings import MEASURES
from meteolake.plans.common import localized_facts
from meteolake.operators.clearsky import all_months_qualify, qualifying_months
from meteolake.operators.daily import daily_summary, monthly_statistics_from_days, season_gaps_from_days
from meteolake.operators.ranking import rank_dense, rank_ordinal
from meteolake.plans.reports import (
    CLEAR_SKY_MONTHS, CURRENT_YEAR, PREVIOUS_YEAR, TOP_K,
    country_monthly_stats as country_monthly_stats_report, ranking_report,
)
from meteolake.session import checkpoint, fresh_dir
from meteolake.sinks.exports import export_cells, export_documents
from meteolake.sinks.files import read_result, write_result
from meteolake.sinks.tables import latest_by, merge_partitions
from meteolake.sources.landing import LANDED_COLUMNS, land_feed, read_landed, split_deliveries
from meteolake.sources.lines import numbered_lines
from meteolake.sources.tables import read_observations, table_exists
from meteolake.sources.wide import current_cells, header_names, to_wide
from meteolake.operators.dimension import observed_cities


# ------------------------------------------------------------- landing/merge

def land_observations(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lands the feed as a typed table partitioned by UTC date (quarantine beside
    it) and returns the landed rows.  Rerunning into the same folder replaces it."""
    out = output_dir or fresh_dir(spark, "landing")
    land_feed(read_observations(spark, input_dir), f"{out}/observations", f"{out}/quarantine")
    return read_landed(spark, f"{out}/observations")


def merge_deliveries(spark: SparkSession, table_path: str, deliveries: DataFrame) -> None:
    """Upserts landed deliveries into the current-readings table at ``table_path``.

    Per (city, ts_utc) the row with the greatest ``received_at`` wins, so the
    merge is idempotent and independent of batch order and size.  Only the
    UTC-date partitions the deliveries touch are rewritten.
    """
    rows = deliveries.select(*LANDED_COLUMNS).withColumn("ts_date", F.to_date("ts_utc"))
    latest = latest_by(["city", "ts_date", "ts_utc"], ["received_at"])
    # Dealt by city and date, rows are sorted once, and lie close to their partition when they are written.
    merge_partitions(spark, table_path, rows, ["ts_date"], lambda both: latest(both.repartition("city", "ts_date")))


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LANDED_COLUMNS)


def merge_observation_deliveries(spark: SparkSession, input_dir: str,
                                 table_path: str | None = None) -> DataFrame:
    """Merges the landed feed into a current-readings table and returns the table."""
    table_path = table_path or fresh_dir(spark, "current")
    landed, _ = split_deliveries(read_observations(spark, input_dir))
    merge_deliveries(spark, table_path, landed)
    return read_current_table(spark, table_path)


# ---------------------------------------------------------------- reports

# Row order of each published file.
REPORT_ORDER = {
    "clear_sky_cities": ["year", "city"],
    "country_monthly_stats_temperature": ["country", "year", "month"],
    "country_monthly_stats_pressure": ["country", "year", "month"],
    "country_monthly_stats_humidity": ["country", "year", "month"],
    "seasonal_gap_ranking": ["country", "currentPosition", "city"],
    "seasonal_gap_ranking_positional": ["country", "currentPosition", "city"],
}


def clear_sky_result(days: DataFrame) -> dict[str, DataFrame]:
    """The clear-sky report from day summaries."""
    monthly = qualifying_months(days.select("year", "month", "day", "city", "hours"))
    return {"clear_sky_cities": all_months_qualify(monthly, CLEAR_SKY_MONTHS)}


def monthly_results(days: DataFrame) -> dict[str, DataFrame]:
    """The country monthly statistics of each measure from day summaries."""
    stats = monthly_statistics_from_days(days, ["country", "year", "month"], MEASURES)
    return {f"country_monthly_stats_{m}": stats.where(F.col("measure") == m) for m in MEASURES}


def ranking_results(days: DataFrame) -> dict[str, DataFrame]:
    """Both seasonal gap rankings from day summaries."""
    years = (PREVIOUS_YEAR, CURRENT_YEAR)
    dense = rank_dense(season_gaps_from_days(days, years), ["country", "year"], "gap")
    ordinal = rank_ordinal(season_gaps_from_days(days, years, unpaired="keep"), ["country", "year"], "gap", "city")
    return {"seasonal_gap_ranking": ranking_report(dense, CURRENT_YEAR, PREVIOUS_YEAR, TOP_K, "drop"),
            "seasonal_gap_ranking_positional": ranking_report(ordinal, CURRENT_YEAR, PREVIOUS_YEAR, TOP_K, "zero")}


def report_results(days: DataFrame) -> dict[str, DataFrame]:
    """The published reports, all derived from one per-city-day summary."""
    return clear_sky_result(days) | monthly_results(days) | ranking_results(days)


def shared_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """One reading of the inputs for all reports: the per-city-day summary,
    checkpointed in the shared folder (about a 24th of the readings)."""
    facts = localized_facts(spark, input_dir, MEASURES, condition="flag")
    return checkpoint(daily_summary(facts, MEASURES))


REPORT_COLUMNS = ("year int, month int, country string, city string, mean double, min double, max double, stddev double, "
                  "currentYear int, currentPosition int, lastYear int, lastPosition int")


def require_new(spark: SparkSession, folders: Iterable[str]) -> None:
    """Fails if one of ``folders`` exists."""
    for path in folders:
        if table_exists(spark, path):
            raise FileExistsError(f"result folder already exists: {path}")


def write_reports(spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str) -> None:
    """Writes each report as one JSON Lines file, in report order, to ``<output_dir>/<report>``.

    Nothing is written if one of the folders exists.
    """
    require_new(spark, [f"{output_dir}/{name}" for name in results])
    for name, df in results.items():
        write_result(df, f"{output_dir}/{name}", sort_by=REPORT_ORDER[name])


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """``report`` and the columns of every written row, null where its report has no such column."""
    rows = spark.read.schema(REPORT_COLUMNS).json([f"{output_dir}/{name}" for name in REPORT_ORDER])
    return rows.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("report"), *rows.columns)


def publish_reports(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole batch job: reads the feed and the dimension once, computes every
    report and writes each as one JSON Lines file to ``<output_dir>/<report>``.

    Fails before writing if a report folder already exists.  Returns ``report, rows``.
    """
    output_dir = output_dir or fresh_dir(spark, "reports")
    require_new(spark, [f"{output_dir}/{name}" for name in REPORT_ORDER])
    write_reports(spark, report_results(shared_days(spark, input_dir)), output_dir)
    names = spark.createDataFrame([(name,) for name in REPORT_ORDER], "report string")
    return (names.join(read_reports(spark, output_dir).groupBy("report").agg(F.count("*").alias("n")), "report", "left")
            .select("report", F.coalesce("n", F.lit(0)).alias("rows")))


def publish_reports_sorted(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publishes all reports and returns every line written with its place in its file.

    ``line`` counts from 1.  Files are ordered by year and city, by country and
    month, or by country and position.
    """
    output_dir = output_dir or fresh_dir(spark, "reports")
    publish_reports(spark, input_dir, output_dir)
    lines = numbered_lines(spark, [f"{output_dir}/{name}" for name in REPORT_ORDER])
    return (lines.select(F.col("folder").alias("report"), F.col("line").cast("long").alias("line"),
                         F.from_json("text", REPORT_COLUMNS).alias("row")).select("report", "line", "row.*"))


def write_report_json(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the country monthly statistics as one JSON Lines file in a new
    folder and returns the file read back with the report's schema."""
    path = output_dir or fresh_dir(spark, "country_monthly_stats")
    report = country_monthly_stats_report(spark, input_dir)
    write_result(report, path)
    return read_result(spark, path, report.schema)


# Cell table and family of each report, and the columns that key its rows.
CELL_LAYOUT = [
    ("clear_sky_cities", "Query1", "SQL", ["year", "city"]),
    ("country_monthly_stats_temperature", "Query2", "SQLtemperature", ["country", "year", "month"]),
    ("country_monthly_stats_pressure", "Query2", "SQLpressure", ["country", "year", "month"]),
    ("country_monthly_stats_humidity", "Query2", "SQLhumidity", ["country", "year", "month"]),
    ("seasonal_gap_ranking", "Query3", "SQL", ["country", "city"]),
    ("seasonal_gap_ranking_positional", "Query3", "core", ["country", "currentPosition"]),
]

DOCUMENT_KEYS = {
    "clear_sky_cities": ["year", "city"],
    "country_monthly_stats": ["measure", "country", "year", "month"],
    "seasonal_gap_ranking": ["country", "city"],
    "seasonal_gap_ranking_positional": ["country", "currentPosition"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_report_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """All report results as wide-column store cells."""
    results = report_results(shared_days(spark, input_dir))
    return _union([export_cells(results[name], table, family, keys, exclude=["measure"])
                   for name, table, family, keys in CELL_LAYOUT])


def export_report_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All report results as keyed JSON documents, one collection per report."""
    days = shared_days(spark, input_dir)
    results = report_results(days)
    frames = {"clear_sky_cities": results["clear_sky_cities"],
              "country_monthly_stats": monthly_statistics_from_days(days, ["country", "year", "month"], MEASURES),
              "seasonal_gap_ranking": results["seasonal_gap_ranking"],
              "seasonal_gap_ranking_positional": results["seasonal_gap_ranking_positional"]}
    return _union([export_documents(df, name, DOCUMENT_KEYS[name]) for name, df in frames.items()])


def wide_measure_files(spark: SparkSession, input_dir: str, measure: str = "temperature") -> DataFrame:
    """Current readings of one measure in the wide file form: ``datetime`` and
    one text column per city of the feed (header names, '_' for space)."""
    observations = read_observations(spark, input_dir)
    return to_wide(current_cells(observations, measure), header_names(observed_cities(observations)))
