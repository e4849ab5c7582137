"""How rows are dealt and read, which decides what the jobs cost on large feeds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meteolake.operators.dimension import city_dimension
from meteolake.operators.readings import current_readings
from meteolake.operators.sequence import trailing_totals
from meteolake.plans.timeseries import reporting_sessions
from meteolake.sources.tables import CITY_ZONES_SCHEMA, FEED_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    """Readings of two cities every third day of 2016 and 2017, made up for the test."""
    rows = []
    for city, warmth in (("A", 280), ("B", 290)):
        for n in range(0, 731, 3):
            at = datetime(2016, 1, 1, 12) + timedelta(days=n)
            rows.append((str(at), city, str(warmth + n % 7), "1000", str(40 + n % 5), "sky is clear" if n % 7 > 3 else "mist",
                         at.replace(tzinfo=timezone.utc)))
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{tmp_path}/observations.parquet")
    spark.createDataFrame([("A", "X", "UTC"), ("B", "X", "UTC")], CITY_ZONES_SCHEMA).write.parquet(f"{tmp_path}/city_zones.parquet")
    return str(tmp_path)


def test_readings_of_a_city_and_date_are_in_one_task(spark):
    at = datetime(2016, 1, 1, tzinfo=timezone.utc)
    feed = spark.createDataFrame([(f"2016-01-0{d} {h:02d}:00:00", "A", "280", "1000", "50", "mist", at)
                                  for d in range(1, 6) for h in range(24)], FEED_SCHEMA)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = current_readings(feed).select(F.to_date("ts_utc").alias("date"), F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(rows) == 5


def test_trailing_totals_and_sessions_need_no_join(spark):
    rows = spark.createDataFrame([("A", s, 1.0) for s in (0, 5, 10, 15, 24, 100)], "k string, s long, v double")
    totals = trailing_totals(rows, ["k"], "s", ["v"], 10)
    assert [r.win_v for r in totals.orderBy("s").collect()] == [1, 2, 2, 2, 2, 1]
    readings = spark.createDataFrame([("A", datetime(2016, 1, 1, 22)), ("A", datetime(2016, 1, 2, 1)), ("A", datetime(2016, 1, 2, 5))],
                                     "city string, ts_utc timestamp_ntz")
    sessions = reporting_sessions(readings)
    assert [(r.session_start.hour, r.session_end.hour, r.readings) for r in sessions.orderBy("session_start").collect()] == [(22, 1, 2), (5, 5, 1)]
    assert all("Join" not in df._jdf.queryExecution().toString() for df in (totals, sessions))
