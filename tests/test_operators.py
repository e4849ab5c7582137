"""Unit checks of the building blocks on small rows built here."""

import pytest
from pyspark.sql import functions as F

from meteolake.functions.cleaning import decimal_value
from meteolake.operators.aggregate import group_extrema, group_mean, group_statistics, group_stddev
from meteolake.operators.ranking import collect_ranked_lists, explode_ranked_lists, rank_ordinal
from meteolake.operators import steps


def test_ranked_lists_round_trip(spark):
    df = spark.createDataFrame([("US", "b", 5.0), ("US", "a", 5.0), ("US", "c", 9.0), ("IL", "d", 1.0)],
                               "country string, city string, gap double")
    ranked = rank_ordinal(df, ["country"], "gap", "city")
    lists = {r.country: r.items for r in collect_ranked_lists(ranked, ["country"], "city").collect()}
    assert lists == {"US": ["c", "a", "b"], "IL": ["d"]}
    back = sorted(tuple(r) for r in explode_ranked_lists(
        collect_ranked_lists(ranked, ["country"], "city")).collect())
    assert back == [("IL", "d", 1), ("US", "a", 2), ("US", "b", 3), ("US", "c", 1)]


def test_group_statistics_projections(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 10.0), ("A", 10.0), ("A", 30.0), ("B", 7.0), ("B", None)],
                               "k string, v double")
    full = {r.k: r for r in group_statistics(df, ["k"], "v").collect()}
    assert (full["A"].mean, full["A"].min, full["A"].max) == (15.0, 10.0, 30.0)
    assert full["A"].stddev == pytest.approx(10.0) and full["B"].stddev is None
    assert {r.k: r.mean for r in group_mean(df, ["k"], "v").collect()} == {"A": 15.0, "B": 7.0}
    assert {(r.k, r.min, r.max) for r in group_extrema(df, ["k"], "v").collect()} == {("A", 10.0, 30.0), ("B", 7.0, 7.0)}
    assert group_stddev(df, ["k"], "v").where(F.col("k") == "B").first().stddev is None


def test_named_steps(spark):
    df = spark.createDataFrame([("2016-03-13 07:00:00", "New_York_City", " 281560 ", "sky is clear", "America/New_York")],
                               "datetime string, city string, raw string, d string, timezone string")
    out = steps.parse_timestamps(df)
    out = steps.normalize_city_names(out)
    out = steps.parse_measurements(out)
    out = steps.repair_scale(out)
    out = steps.flag_condition(out, "d")
    out = steps.add_calendar_fields(steps.to_local_time(out))
    r = out.first()
    assert (r.city, r.value, r.flag, r.hour, r.month) == ("New York City", 281.56, 1, 3, 3)
    assert steps.drop_missing(spark.createDataFrame([(0.0,), (None,), (2.0,)], "value double")).count() == 1
    assert steps.filter_months(out).count() == 1
    with pytest.raises(Exception, match="malformed measure"):
        steps.parse_measurements(spark.createDataFrame([("x",)], "raw string")).collect()


def test_decimal_texts(spark):
    # Made-up cells; the Java parser takes some of those that are no decimals.
    good = {"1.5": 1.5, " 1.5": 1.5, "5 ": 5.0, "5.": 5.0, ".5": 0.5, "+5": 5.0, "-1E+05": -1e5, "1e999": float("inf")}
    bad = ["0x1p3", "0X1P3", "1d", "1f", "NaN", "Infinity", "", "-", "1e", "1 2", "\x1f5", "\u0665", "1_0", "--5", None]
    cells = spark.createDataFrame([(c,) for c in [*good, *bad]], "cell string")
    assert {r.cell: r.value for r in cells.select("cell", decimal_value("cell").alias("value")).collect()} == good | dict.fromkeys(bad)
