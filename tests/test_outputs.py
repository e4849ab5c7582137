"""Written results, exports and landing obey their laws."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meteolake.plans import publish, reports
from meteolake.sinks.exports import export_cells, export_documents
from tests.compare import data_dir
from tests.tables import obs, write_tables


def test_publish_writes_one_file_each_and_refuses_rerun(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-pub-"), "reports")
    folder = data_dir("sf0.001")
    counts = {r.report: r.rows for r in publish.publish_reports(spark, folder, out).collect()}
    assert len(counts) == 6
    for name, n in counts.items():
        files = os.listdir(os.path.join(out, name))
        data = [f for f in files if f.startswith("part-")]
        assert len(data) == 1 and "_SUCCESS" not in files
        with open(os.path.join(out, name, data[0])) as fh:
            assert sum(1 for _ in fh) == n
    assert counts["country_monthly_stats_temperature"] == reports.country_monthly_stats(spark, folder).where(
        F.col("measure") == "temperature").count()
    with pytest.raises(Exception):
        publish.publish_reports(spark, folder, out)


def test_report_json_round_trip(spark):
    folder = data_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="meteolake-json-"), "stats")
    back = publish.write_report_json(spark, folder, path)
    direct = reports.country_monthly_stats(spark, folder)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_cells_rebuild_each_result(spark):
    df = spark.createDataFrame([("US", 2016, 1, 1.5, None), ("IL", 2016, 1, 2.25, 0.5)],
                               "country string, year int, month int, mean double, stddev double")
    cells = export_cells(df, "T", "F", ["country", "year", "month"])
    rows = {}
    for c in cells.collect():
        rows.setdefault(c.row_key, {})[c.qualifier] = c.value
    rebuilt = sorted((r["country"], int(r["year"]), int(r["month"]), float(r["mean"]),
                      float(r["stddev"]) if "stddev" in r else None) for r in rows.values())
    assert rebuilt == sorted(tuple(r) for r in df.collect())


def test_documents_parse_back(spark):
    df = spark.createDataFrame([("US", "A", 1, None)], "country string, city string, position int, x double")
    doc = export_documents(df, "ranking", ["country", "city"]).first()
    assert json.loads(doc.document) == {"country": "US", "city": "A", "position": 1}
    assert json.loads(doc._id) == ["US", "A"]


def test_landing_quarantine_and_rerun(spark):
    rows = [obs("2016-05-01 12:00:00", "Alpha"), obs("2016-05-01 12:00:00", "Alpha"),
            obs("2016-02-30 12:00:00", "Alpha", received="2016-03-01 12:00:00"), obs("2016-05-01 13:00:00", "Alpha", humidity="NaN"),
            obs("2016-05-01 14:00:00", "Alpha", pressure=" ", temperature="0")]
    folder = write_tables(spark, rows)
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-land-"), "landing")
    first = publish.land_observations(spark, folder, out).collect()
    again = publish.land_observations(spark, folder, out).collect()
    assert sorted(first) == sorted(again) and len(first) == 2
    zero = [r for r in first if r.ts_utc.hour == 14][0]
    assert zero.temperature == 0.0 and zero.pressure is None
    reasons = {r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert reasons == {"malformed datetime", "malformed humidity"}
    assert any(d.startswith("ts_date=") for d in os.listdir(os.path.join(out, "observations")))


def test_published_reports_equal_the_queries(spark):
    from tests.compare import assert_same_rows
    folder = data_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-pub-"), "reports")
    publish.publish_reports(spark, folder, out).collect()
    stats = reports.country_monthly_stats(spark, folder)
    expected = {
        "clear_sky_cities": reports.clear_sky_cities(spark, folder),
        "seasonal_gap_ranking": reports.seasonal_gap_ranking(spark, folder),
        "seasonal_gap_ranking_positional": reports.seasonal_gap_ranking_positional(spark, folder),
    }
    for m in ("temperature", "pressure", "humidity"):
        expected[f"country_monthly_stats_{m}"] = stats.where(F.col("measure") == m)
    for name, df in expected.items():
        back = spark.read.schema(df.schema).json(os.path.join(out, name))
        assert_same_rows(back, df.toPandas())


def test_published_files_are_in_report_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-pub-"), "reports")
    publish.publish_reports(spark, data_dir("sf0.01"), out).collect()
    folder = os.path.join(out, "country_monthly_stats_pressure")
    data = [f for f in os.listdir(folder) if f.startswith("part-")][0]
    with open(os.path.join(folder, data)) as fh:
        keys = [(r["country"], r["year"], r["month"]) for r in map(json.loads, fh)]
    assert keys == sorted(keys) and len(keys) > 1
