"""Reports from wide measure files and a city file, and the faults of such files.

Countries and time zones come from the nearest gazetteer place of each city's
coordinates.  What is faulty is listed and left out; it doesn't stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.cleaning import parse_decimal, parse_utc_datetime, rescale_temperature, zero_to_null
from meteolake.operators.daily import daily_summary
from meteolake.operators.dimension import localize
from meteolake.operators.readings import MEASURES
from meteolake.plans.geography import gazetteer_places, geocode
from meteolake.plans.publish import read_reports, report_results, require_new, write_reports
from meteolake.session import checkpoint, fresh_dir
from meteolake.sources.measure_files import (
    city_lines, file_readings, headers, measure_cells, measure_file_lines, measure_lines,
)

LEFT_OUT = "left_out"


def file_cities(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``city, issues, country, timezone`` of every city of the city file or of a measure header.

    ``issues`` is empty for a city that the reports can use.  Equal lines of
    the city file count once.
    """
    position = F.struct("latitude", "longitude")
    known = city_lines(lines).groupBy("city").agg(
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("incomplete"),
        F.count_distinct(position).alias("positions"), F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))
    named = headers(lines).select(F.explode("cities").alias("city")).distinct().withColumn("named", F.lit(True))
    both = checkpoint(known.withColumn("listed", F.lit(True)).join(named, "city", "full"))
    sound = both.where("listed and incomplete = 0 and positions = 1")
    located = geocode(sound.select("city", "latitude", "longitude"), places).select("city", "country", "timezone")
    issues = F.array_compact(F.array(
        F.when(F.col("listed").isNull(), F.lit("missing_city")), F.when(F.col("incomplete") > 0, F.lit("no_coordinates")),
        F.when(F.col("positions") > 1, F.lit("conflicting_city")),
        F.when((F.col("incomplete") == 0) & (F.col("positions") == 1) & F.col("timezone").isNull(), F.lit("no_place"))))
    return both.join(located, "city", "left").select("city", issues.alias("issues"), "country", "timezone")


def file_faults(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """``issue, folder, file, line, city, text``: every fault that would stop or distort the reports.

    ``bad_time`` and ``bad_number`` say where the cell stands and what it
    holds.  The issues of ``cities`` (from :func:`file_cities`) concern a city
    as a whole.  Repeated lines are listed each.
    """
    body = measure_lines(lines)
    none = F.lit(None).cast("string")
    times = body.where(parse_utc_datetime("datetime").isNull()).select(
        F.lit("bad_time").alias("issue"), "folder", "file", "line", none.alias("city"), F.col("datetime").alias("text"))
    numbers = (measure_cells(lines, body.where(F.col("folder").isin(*MEASURES)).drop("datetime"))
               .where((F.col("value") != "") & parse_decimal("value").isNull())
               .select(F.lit("bad_number").alias("issue"), "folder", "file", "line", "city", F.col("value").alias("text")))
    whole = cities.select(F.explode("issues").alias("issue"), none.alias("folder"), none.alias("file"),
                          F.lit(None).cast("int").alias("line"), "city", none.alias("text"))
    return times.unionByName(numbers).unionByName(whole)


def check_input_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every fault of the measure files and the city file; no rows means clean."""
    lines = measure_file_lines(spark, input_dir)
    return file_faults(lines, file_cities(lines, gazetteer_places(spark, input_dir)))


def publish_from_measure_files(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole batch job from measure files, a city file and a gazetteer.

    Writes the six reports, one JSON Lines file each, and the list of what was
    left out with the reason.  Fails before writing if one of these folders
    exists.  Returns the rows written, each with its report's name.
    """
    output_dir = output_dir or fresh_dir(spark, "reports")
    require_new(spark, [f"{output_dir}/{LEFT_OUT}"])
    lines = measure_file_lines(spark, input_dir)
    cities = checkpoint(file_cities(lines, gazetteer_places(spark, input_dir)))
    readings = file_readings(lines).withColumns({
        m: zero_to_null(rescale_temperature(F.col(m)) if m == "temperature" else F.col(m)) for m in MEASURES})
    usable = cities.where(F.size("issues") == 0).select("city", "country", "timezone")
    days = checkpoint(daily_summary(localize(readings, usable, on_unknown="drop"), MEASURES))
    write_reports(spark, report_results(days), output_dir)
    file_faults(lines, cities).write.json(f"{output_dir}/{LEFT_OUT}")
    return read_reports(spark, output_dir)
