"""Hand-computed cases for the semantics the reports depend on."""

import random
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from meteolake.plans import timeseries
from meteolake.functions.calendar import to_local_time
from meteolake.functions.cleaning import clear_flag, parse_decimal, parse_utc_datetime, rescale_temperature
from meteolake.operators.ranking import compare_ranks, rank_dense, rank_ordinal, top_k_per_group
from meteolake.operators.seasons import filter_calendar, season_gap
from meteolake.plans import feed, reports
from tests.tables import obs, write_tables


def test_clear_flag_is_exact(spark):
    df = spark.createDataFrame([("sky is clear",), ("Sky is Clear",), (None,), (" sky is clear",)], "d string")
    assert [r.f for r in df.select(clear_flag("d").alias("f")).collect()] == [1, 0, 0, 0]


def test_rescale_once_above_400(spark):
    df = spark.createDataFrame([(400.0,), (281560.0,), (28156.0,)], "t double")
    got = [r.t for r in df.select(rescale_temperature(F.col("t")).alias("t")).collect()]
    assert got == [400.0, 281.56, 28.156]


def test_decimal_parsing_is_strict(spark):
    cells = ["1.5", " 2 ", "", "abc", "NaN", "1.5d", "0x1p3", "-3e2", None, "1e999"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_decimal("c").alias("v")).collect()]
    assert got == [1.5, 2.0, None, None, None, None, None, -300.0, None, None]


def test_datetime_parsing_rejects_impossible_and_other_forms(spark):
    cells = ["2016-02-29 23:00:00", "2016-02-30 00:00:00", "2016-02-01", "2016-02-01T00:00:00"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.t for r in df.select(parse_utc_datetime("c").alias("t")).collect()]
    assert got == [datetime(2016, 2, 29, 23), None, None, None]


@pytest.mark.parametrize("utc_text,zone,local", [
    ("2017-01-01 03:00:00", "America/Los_Angeles", datetime(2016, 12, 31, 19)),
    ("2016-12-31 22:00:00", "Asia/Jerusalem", datetime(2017, 1, 1, 0)),
    ("2016-03-13 07:00:00", "America/New_York", datetime(2016, 3, 13, 3)),
    ("2016-11-06 05:00:00", "America/New_York", datetime(2016, 11, 6, 1)),
    ("2016-11-06 06:00:00", "America/New_York", datetime(2016, 11, 6, 1)),
    ("2016-07-01 19:00:00", "America/Phoenix", datetime(2016, 7, 1, 12)),
])
def test_local_time_follows_each_zone(spark, utc_text, zone, local):
    df = spark.createDataFrame([(utc_text, zone)], "t string, z string")
    got = df.select(to_local_time(parse_utc_datetime("t"), F.col("z")).alias("l")).first().l
    assert got == local


def test_local_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.createDataFrame([("2016-03-13 07:00:00", "America/New_York")], "t string, z string")
        got = df.select(to_local_time(parse_utc_datetime("t"), F.col("z")).alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2016, 3, 13, 3)


def test_latest_delivery_wins_and_zero_is_missing(spark):
    rows = [
        obs("2016-05-01 12:00:00", "Alpha", temperature="290", humidity="", received="2016-05-01 12:10:00"),
        obs("2016-05-01 12:00:00", "Alpha", temperature="300", humidity="0", received="2016-05-02 00:00:00"),
        obs("2016-05-01 12:00:00", "Alpha", temperature="300", humidity="0", received="2016-05-02 00:00:00"),
        obs("2016-05-01 13:00:00", "Alpha", temperature="310000", humidity="50"),
    ]
    folder = write_tables(spark, rows)
    got = {r.measure: r for r in reports.country_monthly_stats(spark, folder).collect()}
    assert got["temperature"].mean == pytest.approx(305.0)
    assert got["temperature"].min == 300.0 and got["temperature"].max == 310.0
    assert got["humidity"].mean == 50.0 and got["humidity"].stddev is None
    keep = {r.measure: r for r in reports.country_monthly_stats_keep_zeros(spark, folder).collect()}
    assert keep["humidity"].mean == 25.0


def test_pooled_statistics(spark):
    rows = [obs(f"2016-05-0{d} 12:00:00", "Alpha", temperature="10") for d in (1, 2, 3)]
    rows += [obs("2016-05-01 12:00:00", "Beta", temperature="30")]
    folder = write_tables(spark, rows)
    t = [r for r in reports.country_monthly_stats(spark, folder).collect() if r.measure == "temperature"][0]
    assert (t.mean, t.min, t.max) == (15.0, 10.0, 30.0)
    assert t.stddev == pytest.approx(10.0)


def test_missing_city_fails_naming_it(spark):
    folder = write_tables(spark, [obs("2016-05-01 12:00:00", "Nowhere_Town")])
    with pytest.raises(Exception, match="Nowhere Town"):
        reports.country_monthly_stats(spark, folder).collect()


def test_malformed_measure_fails(spark):
    folder = write_tables(spark, [obs("2016-05-01 12:00:00", "Alpha", pressure="abc")])
    with pytest.raises(Exception, match="malformed measure"):
        reports.country_monthly_stats(spark, folder).collect()


def test_conflicting_dimension_fails(spark):
    zones = [("Alpha", "US", "America/New_York"), ("Alpha", "CA", "America/Toronto")]
    folder = write_tables(spark, [obs("2016-05-01 12:00:00", "Alpha")], zones=zones)
    with pytest.raises(Exception, match="conflicting city dimension entries for city: Alpha"):
        reports.country_monthly_stats(spark, folder).collect()


ZONES = {"Alpha": "America/New_York", "Beta": "America/Los_Angeles", "Gamma": "Asia/Jerusalem"}


def _utc_text(city, year, month, day, hour):
    local = datetime(year, month, day, hour, tzinfo=ZoneInfo(ZONES[city]))
    return local.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _clear_month(city, year, month, clear_days, clear_hours=18):
    """Feed rows giving ``clear_days`` local days with ``clear_hours`` clear readings."""
    rows = []
    for day in range(14, 14 + clear_days):
        for h in range(24):
            desc = "sky is clear" if h < clear_hours else "few clouds"
            rows.append(obs(_utc_text(city, year, month, day, h), city, description=desc))
    return rows


def test_clear_sky_thresholds(spark):
    rows = []
    rows += _clear_month("Alpha", 2016, 2, 15) + _clear_month("Alpha", 2016, 3, 15) + _clear_month("Alpha", 2016, 4, 15)
    rows += _clear_month("Beta", 2016, 2, 14) + _clear_month("Beta", 2016, 3, 15) + _clear_month("Beta", 2016, 4, 15)
    rows += _clear_month("Gamma", 2016, 2, 15, clear_hours=17)
    folder = write_tables(spark, rows)
    got = sorted((r.year, r.city) for r in reports.clear_sky_cities(spark, folder).collect())
    assert got == [(2016, "Alpha")]
    assert reports.clear_sky_cities_mar_may(spark, folder).count() == 0
    monthly = {(r.city, r.month): r.days for r in reports.monthly_clear_days(spark, folder).collect()}
    assert monthly == {("Alpha", 2): 15, ("Alpha", 3): 15, ("Alpha", 4): 15, ("Beta", 3): 15, ("Beta", 4): 15}


def test_midday_hours_are_inclusive(spark):
    df = spark.createDataFrame([(11,), (12,), (15,), (16,)], "hour int")
    assert [r.hour for r in filter_calendar(df).collect()] == [12, 15]


def test_season_gap_unpaired(spark):
    means = spark.createDataFrame(
        [(2017, "US", "A", 1, 280.0), (2017, "US", "B", 1, 280.0), (2017, "US", "B", 2, 300.0)],
        "year int, country string, city string, season int, mean double")
    assert {r.city: r.gap for r in season_gap(means).collect()} == {"B": 20.0}
    assert {r.city: r.gap for r in season_gap(means, unpaired="keep").collect()} == {"A": 280.0, "B": 20.0}


def test_dense_and_ordinal_ties(spark):
    gaps = spark.createDataFrame([("US", c, g) for c, g in
                                  [("A", 20.0), ("B", 20.0), ("C", 16.0), ("D", 8.0), ("E", 4.0)]],
                                 "country string, city string, gap double")
    dense = {r.city: r.position for r in top_k_per_group(gaps, ["country"], "gap", 3).collect()}
    assert dense == {"A": 1, "B": 1, "C": 2, "D": 3}
    ordinal = {r.city: r.position for r in
               top_k_per_group(gaps, ["country"], "gap", 3, ties="ordinal", tiebreak="city").collect()}
    assert ordinal == {"A": 1, "B": 2, "C": 3}


def test_compare_ranks_absent(spark):
    cur = spark.createDataFrame([("US", "A", 1), ("US", "B", 2)], "country string, city string, position int")
    prev = spark.createDataFrame([("US", "B", 4)], "country string, city string, position int")
    dropped = compare_ranks(cur, prev, ["country", "city"]).collect()
    assert [(r.city, r.lastPosition) for r in dropped] == [("B", 4)]
    zero = {r.city: r.lastPosition for r in compare_ranks(cur, prev, ["country", "city"], absent="zero").collect()}
    assert zero == {"A": 0, "B": 4}


def test_gap_rankings_differ_as_designed(spark):
    """A 2017 leader without 2016 data: dense drops it, positional keeps it with 0."""
    rows = []
    for city, winter, summer, years in [("Alpha", 270, 300, (2016, 2017)), ("Beta", 275, 290, (2016, 2017)),
                                        ("Gamma", 260, 310, (2017,))]:
        for y in years:
            for month, t in ((2, winter), (7, summer)):
                rows.append(obs(_utc_text(city, y, month, 10, 13), city, temperature=str(t)))
    zones = [("Alpha", "US", "America/New_York"), ("Beta", "US", "America/Los_Angeles"),
             ("Gamma", "US", "Asia/Jerusalem")]
    folder = write_tables(spark, rows, zones=zones)
    dense = sorted((r.city, r.currentPosition, r.lastPosition) for r in reports.seasonal_gap_ranking(spark, folder).collect())
    assert dense == [("Alpha", 2, 1), ("Beta", 3, 2)]
    ordinal = sorted((r.city, r.currentPosition, r.lastPosition)
                     for r in reports.seasonal_gap_ranking_positional(spark, folder).collect())
    assert ordinal == [("Alpha", 2, 1), ("Beta", 3, 2), ("Gamma", 1, 0)]


def test_quality_report_counts(spark):
    rows = [obs("2016-05-01 12:00:00", "Alpha", temperature="", pressure="0", humidity=None, description="Sky is  Clear"),
            obs("2016-05-01 13:00:00", "Alpha", temperature="291250", pressure="x1", humidity=" ", description="sky is clear "),
            obs("2016-05-01 13:00:00", "Alpha", temperature="291250", pressure="x1", humidity=" ", description="sky is clear ")]
    folder = write_tables(spark, rows)
    got = {r.measure: r for r in feed.observation_quality_report(spark, folder).collect()}
    t, p, h, d = got["temperature"], got["pressure"], got["humidity"], got["weather_description"]
    assert (t.cells, t.empty_cells, t.scaled_cells) == (3, 1, 2)
    assert (p.zero_cells, p.malformed_cells) == (1, 2)
    assert (h.null_cells, h.empty_cells) == (1, 2)
    assert d.malformed_cells == 3


def test_ranks_equal_brute_force(spark):
    rng = random.Random(9)  # few distinct gaps, and one that a third of all cities share
    rows = [(rng.choice(["US", "US", "IL"]), 2017, f"city{i:04d}", float(rng.choice([7, *range(40)][:rng.choice([1, 41, 41])]))) for i in range(1500)]
    df = spark.createDataFrame(rows, "country string, year int, city string, gap double").repartition(6)
    for country in ("US", "IL"):
        own = [r for r in rows if r[0] == country]
        gaps = sorted({r[3] for r in own}, reverse=True)
        dense = {r.city: r.position for r in rank_dense(df, ["country", "year"], "gap").where(F.col("country") == country).collect()}
        assert dense == {r[2]: gaps.index(r[3]) + 1 for r in own}
        ordinal = rank_ordinal(df, ["country", "year"], "gap", "city").where(F.col("country") == country).orderBy("position").collect()
        assert [r.city for r in ordinal] == [r[2] for r in sorted(own, key=lambda r: (-r[3], r[2]))]
        assert [r.position for r in ordinal] == list(range(1, len(own) + 1))


def test_utc_hours_ignore_the_session_zone(spark):
    """At 01:00 UTC on 2017-03-26 clocks in Rome jump from 02:00 to 03:00."""
    folder = write_tables(spark, [obs("2017-03-26 01:10:00", "Alpha"), obs("2017-03-26 02:10:00", "Alpha"), obs("2017-03-26 03:10:00", "Alpha")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        assert [r.hours_covered for r in timeseries.coverage_by_city_month(spark, folder).collect()] == [3]
        hours = timeseries.hourly_resampled_temperature(spark, folder).collect()
        assert sorted(r.hour_utc.hour for r in hours) == [1, 2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
