"""The physical plans have the shape the jobs are designed for."""

import pytest

from meteolake.plans import reports, timeseries
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dimension_join_is_broadcast_and_dedup_is_hashed(spark):
    text = formatted(reports.country_monthly_stats(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    fact_side = text.split("BroadcastExchange")[0]
    assert "SortAggregate" not in fact_side


def test_scan_reads_only_needed_columns_and_pushes_time_bounds(spark):
    text = formatted(reports._temperature_facts(spark, data_dir("sf0.001"), years=(2016, 2017)))
    feed_scan = [block for block in text.split("Scan parquet") if "observations.parquet" in block][0]
    schema = feed_scan.split("ReadSchema:")[1].splitlines()[0]
    assert "temperature" in schema and "pressure" not in schema and "weather_description" not in schema
    pushed = feed_scan.split("PushedFilters:")[1].splitlines()[0]
    assert "GreaterThanOrEqual(datetime" in pushed and "LessThan(datetime" in pushed


def test_per_city_sequences_are_split_by_day(spark):
    text = formatted(timeseries.reading_gaps(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "specifiedwindowframe" in line.lower()]
    assert windows and all("_bucket" in w for w in windows if "lag(" in w)
