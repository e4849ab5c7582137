"""Per-city time series over current readings in UTC: gaps, coverage,
resampling, interpolation, rolling means, transitions, streaks and spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import epoch_seconds, utc_hour
from meteolake.operators.clearsky import MIN_CLEAR_HOURS
from meteolake.operators.readings import current_readings
from meteolake.operators.sequence import islands, previous_row, trailing_totals
from meteolake.plans.common import localized_facts
from meteolake.sources.tables import read_observations

GAP_HOURS = 3
HOT_DAY_K = 303.15
MIN_SPELL_DAYS = 3
MAX_INTERPOLATION_HOURS = 6


def _current(spark, input_dir, measures=(), condition=None) -> DataFrame:
    return current_readings(read_observations(spark, input_dir), measures, condition)


def reading_gaps(spark: SparkSession, input_dir: str, min_hours: float = GAP_HOURS) -> DataFrame:
    """Every silence longer than ``min_hours`` between consecutive readings of a city."""
    cur = _current(spark, input_dir)
    seq = previous_row(cur, ["city"], "ts_utc")
    gap = (epoch_seconds("ts_utc") - epoch_seconds("prev_ts_utc")) / 3600.0
    return (seq.where(F.col("prev_ts_utc").isNotNull() & (gap > min_hours))
            .select("city", F.col("prev_ts_utc").alias("gap_start"),
                    F.col("ts_utc").alias("gap_end"), gap.alias("hours")))


def coverage_by_city_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and UTC month, the share of hours with at least one reading."""
    cur = _current(spark, input_dir)
    hours = cur.select("city", utc_hour(F.col("ts_utc")).alias("hour")).distinct()
    return (hours.groupBy("city", F.year("hour").alias("year"), F.month("hour").alias("month"))
            .agg(F.count(F.lit(1)).alias("hours_covered"),
                 (F.dayofmonth(F.last_day(F.min("hour"))) * 24).cast("int").alias("hours_in_month"))
            .withColumn("coverage", F.col("hours_covered") / F.col("hours_in_month")))


def condition_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city, counts of changes from one description to another between consecutive readings."""
    cur = _current(spark, input_dir, condition="text")
    seq = previous_row(cur, ["city"], "ts_utc", ["weather_description"])
    frm, to = F.col("prev_weather_description"), F.col("weather_description")
    usable = frm.isNotNull() & (frm != "") & to.isNotNull() & (to != "") & (frm != to)
    return (seq.where(usable)
            .groupBy("city", frm.alias("from_condition"), to.alias("to_condition"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def _hourly_temperature(spark, input_dir) -> DataFrame:
    cur = _current(spark, input_dir, ("temperature",))
    return (cur.groupBy("city", utc_hour(F.col("ts_utc")).alias("hour_utc"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature")))


def hourly_resampled_temperature(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each city's temperature on a regular UTC hourly grid from its first to its
    last reading hour; empty hours have 0 readings and a null temperature."""
    hourly = _hourly_temperature(spark, input_dir)
    spans = hourly.groupBy("city").agg(F.min("hour_utc").alias("a"), F.max("hour_utc").alias("b"))
    grid = spans.select("city", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"))
    return (grid.join(hourly, ["city", "hour_utc"], "left")
            .select("city", "hour_utc", F.coalesce("readings", F.lit(0)).alias("readings"), "temperature"))


def interpolated_temperature(spark: SparkSession, input_dir: str,
                             max_hours: int = MAX_INTERPOLATION_HOURS) -> DataFrame:
    """The hourly grid with empty hours filled by linear interpolation between
    the nearest earlier and later values at most ``max_hours`` apart."""
    grid = hourly_resampled_temperature(spark, input_dir).withColumn(
        "_h", (epoch_seconds("hour_utc") / 3600).cast("long"))
    point = F.when(F.col("temperature").isNotNull(), F.struct(F.col("_h").alias("h"), F.col("temperature").alias("v")))
    w = Window.partitionBy("city").orderBy("_h")
    before = F.last(point, ignorenulls=True).over(w.rangeBetween(-max_hours, -1))
    after = F.first(point, ignorenulls=True).over(w.rangeBetween(1, max_hours))
    g = grid.withColumns({"_a": before, "_b": after})
    a, b = F.col("_a"), F.col("_b")
    fill = (F.col("temperature").isNull() & a.isNotNull() & b.isNotNull()
            & ((b["h"] - a["h"]) <= max_hours))
    value = a["v"] + (b["v"] - a["v"]) * (F.col("_h") - a["h"]) / (b["h"] - a["h"])
    return g.select("city", "hour_utc",
                    F.when(fill, value).otherwise(F.col("temperature")).alias("temperature"),
                    fill.alias("interpolated"))


def rolling_24h_temperature(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each reading with a temperature, the city's mean over (t - 24 h, t].

    Computed as running totals of the readings that enter and leave the window,
    so the work does not grow with the number of readings in 24 hours.
    """
    cur = _current(spark, input_dir, ("temperature",)).where(F.col("temperature").isNotNull())
    x = cur.withColumns({"_s": epoch_seconds("ts_utc"),
                         "_v": F.col("temperature"), "_one": F.lit(1).cast("long")})
    win = trailing_totals(x, ["city"], "_s", ["_v", "_one"], 24 * 3600)
    return win.select("city", "ts_utc", "temperature",
                      (F.col("win__v") / F.col("win__one")).cast("double").alias("window_mean"),
                      F.col("win__one").alias("window_readings"))


def clear_day_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per city and local year, the longest run of consecutive clear days and its first day."""
    facts = localized_facts(spark, input_dir, (), condition="flag")
    days = (facts.groupBy("city", "year", F.to_date("ts_local").alias("d"))
            .agg(F.sum("is_clear").alias("hours"))
            .where(F.col("hours") >= MIN_CLEAR_HOURS))
    runs = (islands(days, ["city", "year"], "d")
            .groupBy("city", "year", "island")
            .agg(F.count(F.lit(1)).cast("int").alias("length"), F.min("d").alias("first_day")))
    return (runs.groupBy("city", "year")
            .agg(F.max("length").alias("longest"),
                 F.min_by("first_day", F.struct((-F.col("length")).alias("k"), F.col("first_day"))).alias("first_day")))


def heat_wave_spells(spark: SparkSession, input_dir: str, threshold: float = HOT_DAY_K,
                     min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive local days whose maximum reaches ``threshold``."""
    facts = localized_facts(spark, input_dir, ("temperature",), condition=None)
    daily = (facts.where(F.col("temperature").isNotNull())
             .groupBy("city", F.to_date("ts_local").alias("d"))
             .agg(F.max("temperature").alias("tmax"))
             .where(F.col("tmax") >= threshold))
    return (islands(daily, ["city"], "d")
            .groupBy("city", "island")
            .agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("peak"))
            .where(F.col("days") >= min_days)
            .select("city", "start_date", "end_date", "days", "peak"))


def reporting_sessions(readings: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Sessions of ``city, ts_utc`` readings split by silences longer than ``gap_hours``.

    Columns ``city, session_start, session_end, readings``.  ``readings``
    must be distinct on (city, ts_utc).
    """
    # Sessions are found within UTC dates first.  Few remain of a date, however many
    # readings it has, and those are joined across midnight.
    gap = gap_hours * 3600
    parts = readings.select("city", F.to_date("ts_utc").alias("_date"), F.col("ts_utc").alias("_start"), F.col("ts_utc").alias("_end"),
                            F.lit(1).cast("long").alias("_n"))
    return (_joined_sessions(_joined_sessions(parts, ["city", "_date"], gap), ["city"], gap)
            .select("city", F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), F.col("_n").alias("readings")))


def _joined_sessions(parts: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Joins the parts of sessions (``_start, _end, _n``) that silences of at most ``gap_seconds`` separate within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("_start")
    silence = epoch_seconds("_start") - epoch_seconds(F.lag("_end").over(w))
    return (parts.withColumn("_new", F.when(silence <= gap_seconds, 0).otherwise(1))
            .withColumn("_session", F.sum("_new").over(w)).groupBy(*keys, "_session")
            .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n")))


def city_reporting_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reporting sessions of each city over the whole feed (batch form)."""
    return reporting_sessions(_current(spark, input_dir))
