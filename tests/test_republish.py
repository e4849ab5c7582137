"""Change sets turn old reports into new ones, and stopped merges lose nothing."""

import pytest
from pyspark.sql import functions as F

from meteolake.plans import publish, republish
from meteolake.session import fresh_dir
from meteolake.sinks import tables
from meteolake.sources.tables import read_observations
from tests.compare import assert_same_rows, data_dir
from tests.tables import obs, write_tables

LATER = "2018-02-01 00:00:00"


def all_rows(spark, folder):
    return republish.report_rows(publish.report_results(publish.shared_days(spark, folder)))


def test_changes_turn_old_reports_into_new_ones(spark):
    folder, state = data_dir("sf0.001"), fresh_dir(spark, "state")
    changes = republish.republish_changed_reports(spark, folder, state)
    earlier = fresh_dir(spark, "earlier")
    read_observations(spark, folder).where("received_at < timestamp'2017-04-20 00:00:00'").write.parquet(f"{earlier}/observations.parquet")
    spark.read.parquet(f"{folder}/city_zones.parquet").write.parquet(f"{earlier}/city_zones.parquet")
    old, new = all_rows(spark, earlier), all_rows(spark, folder)
    assert_same_rows(republish.apply_changes(old, changes), new.toPandas())
    assert_same_rows(changes, republish.changed_rows(old, new).select(*changes.columns).toPandas())
    assert changes.count() < new.count()
    kept = spark.read.parquet(f"{state}/rows").where("not deleted").select(*new.columns)
    assert_same_rows(kept, new.toPandas())
    assert republish.republish_changed_reports(spark, folder, state).count() == 0


def test_rows_are_inserted_updated_and_deleted(spark):
    # Made-up readings: one month gains a reading, one appears, one loses its only temperature.
    rows = [obs("2016-05-03 12:00:00", "Alpha", "280"), obs("2016-06-03 12:00:00", "Alpha", "290"), obs("2016-07-03 12:00:00", "Gamma", "300")]
    later = [obs("2016-05-04 12:00:00", "Beta", "284", received=LATER), obs("2016-06-03 12:00:00", "Alpha", "", received=LATER),
             obs("2016-08-03 12:00:00", "Gamma", "301", received=LATER), obs("2016-07-03 12:00:00", "Gamma", "300", received=LATER)]
    folder = write_tables(spark, rows + later)
    changes = republish.republish_changed_reports(spark, folder, since="2018-01-01 00:00:00")
    found = {(r.action, r.country, r.month, r["mean"]) for r in changes.where("report = 'country_monthly_stats_temperature'").collect()}
    assert found == {("update", "US", 5, 282.0), ("delete", "US", 6, 290.0), ("insert", "IL", 8, 301.0)}
    assert republish.republish_changed_reports(spark, folder, since="2019-01-01 00:00:00").count() == 0


def test_a_stopped_merge_loses_no_rows(spark, monkeypatch):
    path, keep_last = fresh_dir(spark, "table"), tables.latest_by(["id"], ["version"])
    rows = lambda ids, version: spark.createDataFrame([(i, version, i % 2) for i in ids], "id long, version int, part int")
    merge = lambda df: tables.merge_partitions(spark, path, df, ["part"], keep_last)
    merge(rows(range(10), 1))

    def stop(df, path, partition_by):
        # The partition's old files are gone and the new ones not yet there.
        df.limit(0).unionByName(rows([99], 0).withColumn("part", F.lit(0))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            merge(rows([0, 12], 2))
    assert spark.read.parquet(path).where("part = 0").count() == 1
    merge(rows([0, 12], 2))  # the replayed batch
    merge(rows([1], 3))
    found = {(r.id, r.version) for r in spark.read.parquet(path).collect()}
    assert found == {(0, 2), (12, 2), (1, 3)} | {(i, 1) for i in range(2, 10)}


def test_first_merge_writes_rows_once(spark, monkeypatch):
    path = fresh_dir(spark, "first")
    staged = []
    monkeypatch.setattr(tables, "_stage", lambda rows, path: staged.append(path))
    rows = spark.createDataFrame([("a", 1, None, 0), ("a", 2, "new", 0), ("b", 1, "x", 1)], "k string, v int, text string, part int")
    tables.merge_partitions(spark, path, rows, ["part"], tables.latest_by(["k"], ["v"]))
    assert not staged and sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 2, "new", 0), ("b", 1, "x", 1)]
