"""Reports from wide measure files, and the faults such files can hold.

All cities, places and faulty cells here are made up for the tests.
"""

import csv
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from meteolake.plans import measure_files, publish, reports
from meteolake.sources.lines import numbered_lines, split_cells
from tests.compare import assert_same_rows, data_dir
from tests.tables import write_tables

PLACES = [(1, "Near Alpha", 10.0, 20.0, "US", "America/New_York"), (2, "Near Beta", -30.0, 179.9, "FJ", "Pacific/Fiji"),
          (3, "No zone", 50.0, 50.0, "XX", None)]
CITIES = ["City,Latitude,Longitude", "Alpha One,10.1,20.1", "Alpha One,10.1,20.1", "Beta,-30.1,-179.9", "Half,,5.0", "Text,1.0,east",
          "Moved,10.0,20.0", "Moved,10.5,20.0", "Far,80.0,0.0", "Zoneless,50.0,50.1"]


def files(measure_lines: dict) -> dict:
    return {("city_attributes", "cities.csv"): CITIES} | {(folder, f"{folder}_{i}.csv"): lines
            for folder, parts in measure_lines.items() for i, lines in enumerate(parts)}


@pytest.fixture(scope="module")
def faulty():
    head = "datetime,Alpha_One,Beta"
    return files({
        "temperature": [[head, "2016-02-30 00:00:00,280,281", '2016-02-01 00:00:00,"1,013",n/a', "2016-02-01 01:00:00,,1e999"],
                        ["datetime,Beta,Ghost_Town", '"01.02.2017 00:00",1,2', "2017-02-01 00:00:00,280.5, 281 ", "2017-02-01 00:00:00,NaN,281"]],
        "pressure": [[head, "2016-02-01 00:00:00,0x1p3,1000"]],
        "humidity": [[head, '2016-02-01 00:00:00,"50",--']],
        "weather_description": [[head, "2016-02-01T00:00:00,sky is clear,n/a", "2016-02-01 00:00:00,sky is clear,n/a"]],
    })


def as_table(spark, contents) -> str:
    folder = write_tables(spark, gazetteer=PLACES)
    rows = [(folder_, file, i, text) for (folder_, file), lines in contents.items() for i, text in enumerate(lines, 1)]
    spark.createDataFrame(rows, "folder string, file string, line int, text string").write.parquet(f"{folder}/input_files.parquet")
    return folder


def as_csv(spark, contents) -> str:
    root = write_tables(spark, gazetteer=PLACES)
    for (folder, file), lines in contents.items():
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, file), "w") as out:
            out.write("\n".join(lines) + "\n")
    return root


@pytest.mark.parametrize("form", [as_table, as_csv])
def test_every_fault_is_listed_with_its_place(spark, faulty, form):
    got = {(r.issue, r.file, r.line, r.city, r.text) for r in measure_files.check_input_files(spark, form(spark, faulty)).collect()}
    assert got == {
        ("bad_time", "temperature_0.csv", 2, None, "2016-02-30 00:00:00"), ("bad_time", "temperature_1.csv", 2, None, "01.02.2017 00:00"),
        ("bad_time", "weather_description_0.csv", 2, None, "2016-02-01T00:00:00"),
        ("bad_number", "temperature_0.csv", 3, "Alpha One", "1,013"), ("bad_number", "temperature_0.csv", 3, "Beta", "n/a"),
        ("bad_number", "temperature_0.csv", 4, "Beta", "1e999"), ("bad_number", "temperature_1.csv", 4, "Beta", "NaN"),
        ("bad_number", "pressure_0.csv", 2, "Alpha One", "0x1p3"), ("bad_number", "humidity_0.csv", 2, "Beta", "--"),
        ("missing_city", None, None, "Ghost Town", None), ("no_coordinates", None, None, "Half", None),
        ("no_coordinates", None, None, "Text", None), ("conflicting_city", None, None, "Moved", None),
        ("no_place", None, None, "Far", None), ("no_place", None, None, "Zoneless", None)}


def test_reports_leave_faulty_cells_and_cities_out(spark, faulty):
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-files-"), "reports")
    got = measure_files.publish_from_measure_files(spark, as_csv(spark, faulty), out).collect()
    stats = {(r.report[22:], r.country, r.year, r.month): r.mean for r in got if r.report.startswith("country")}
    # Beta's one midday reading is its gap in the ranking by position.
    assert [(r.report, r.city) for r in got if not r.report.startswith("country")] == [("seasonal_gap_ranking_positional", "Beta")]
    # Alpha's lines at 00:00 UTC belong to 31 January in New York.
    assert stats == {("temperature", "FJ", 2017, 2): 280.5, ("pressure", "FJ", 2016, 2): 1000.0, ("humidity", "US", 2016, 1): 50.0}
    assert spark.read.json(f"{out}/left_out").count() == 15
    for name in os.listdir(out):
        assert "_SUCCESS" not in os.listdir(os.path.join(out, name)) or name == "left_out"
    with pytest.raises(FileExistsError):
        measure_files.publish_from_measure_files(spark, as_csv(spark, faulty), out)


def test_reports_equal_those_of_the_same_readings_as_a_feed(spark):
    """The files, read by Python's csv module and turned into a feed, give the same reports."""
    folder = data_dir("sf0.001")
    lines = pd.read_parquet(f"{folder}/input_files.parquet").sort_values(["folder", "file", "line"])
    cells, numeric = {}, ("temperature", "pressure", "humidity")
    for (measure, _), part in lines[lines.folder != "city_attributes"].groupby(["folder", "file"]):
        head, *rows = csv.reader(part.text)
        for time, *values in rows:
            for city, value in zip(head[1:], values):
                if measure in numeric and not value.replace(".", "", 1).isdigit():
                    value = None
                if value:
                    cells.setdefault((time, city), {})[measure] = value
    good = {r.city.replace(" ", "_"): r for r in measure_files.file_cities(
        measure_files.measure_file_lines(spark, folder), measure_files.gazetteer_places(spark, folder)).collect() if not r.issues}
    assert len(good) > 5
    feed = pd.DataFrame([(time, city, *[v.get(m) for m in (*numeric, "weather_description")]) for (time, city), v in cells.items()
                         if city in good and len(time) == 19 and time[4] == time[7] == "-"],
                        columns=["datetime", "city", *numeric, "weather_description"])
    feed["received_at"] = pd.Timestamp("2018-02-01", tz="UTC")
    other = write_tables(spark, zones=[(r.city, r.country, r.timezone) for r in good.values()])
    os.mkdir(f"{other}/feed")
    feed.astype({"received_at": "datetime64[us, UTC]"}).to_parquet(f"{other}/feed/observations.parquet")
    os.symlink(f"{other}/city_zones.parquet", f"{other}/feed/city_zones.parquet")
    out = tempfile.mkdtemp(prefix="meteolake-files-")
    publish.publish_reports(spark, f"{other}/feed", f"{out}/a")
    got = measure_files.publish_from_measure_files(spark, folder, f"{out}/b")
    assert assert_same_rows(got, publish.read_reports(spark, f"{out}/a").toPandas()) > 100


def test_lines_are_numbered_across_blocks(spark):
    root = tempfile.mkdtemp(prefix="meteolake-lines-")
    texts = {f"{n}.csv": [f"{n} {i} {'x' * (i % 50)}" for i in range(n)] for n in (1, 700, 5000)}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w") as out:
            out.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = numbered_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.file, r.line): r.text for r in got} == {(f, i): t for f, lines in texts.items() for i, t in enumerate(lines, 1)}


def test_cells_of_quoted_lines(spark):
    texts = ['a,b,,', '"a,b",c', 'x,"he said ""no""",""', "", '"', 'a"b,c']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.c for r in df.select(split_cells(df.t).alias("c")).collect()] == [
        ["a", "b", "", ""], ["a,b", "c"], ["x", 'he said "no"', ""], [""], ['"'], ['a"b', "c"]]


def test_published_files_number_their_lines(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-sorted-"), "reports")
    got = publish.publish_reports_sorted(spark, data_dir("sf0.01"), out).collect()
    order = {"clear": lambda r: (r.year, r.city), "count": lambda r: (r.country, r.year, r.month),
             "seaso": lambda r: (r.country, r.currentPosition, r.city)}
    for report in publish.REPORT_ORDER:
        rows = sorted((r for r in got if r.report == report), key=lambda r: r.line)
        assert [r.line for r in rows] == list(range(1, len(rows) + 1)) and rows == sorted(rows, key=order[report[:5]])


def test_equal_gaps_of_different_means_tie(spark):
    """260.3 - 250.1 and 300.3 - 290.1 are equal, as are means of equal days in another order."""
    start = datetime(2017, 1, 1, 17, tzinfo=timezone.utc)
    winter, summer = [start + timedelta(days=i) for i in range(3)], [start + timedelta(days=180 + i) for i in range(3)]
    cities = {"A": ((250.1, 250.2, 250.0), (260.3, 260.4, 260.2)), "B": ((290.1, 290.0, 290.2), (300.2, 300.4, 300.3)),
              "C": ((250.0, 250.0, 250.0), (250.00000009, 250.00000009, 250.00000009))}
    rows = [(f"{(t - timedelta(days=365 * back)):%Y-%m-%d %H:%M:%S}", city, str(v), None, None, None, t)
            for city, (w, s) in cities.items() for days, values in ((winter, w), (summer, s))
            for t, v in zip(days, values) for back in (0, 1)]
    folder = write_tables(spark, rows, [(c, "US", "America/New_York") for c in cities])
    out = os.path.join(tempfile.mkdtemp(prefix="meteolake-ties-"), "reports")
    publish.publish_reports(spark, folder, out)
    written = publish.read_reports(spark, out).where("report = 'seasonal_gap_ranking'")
    from meteolake.plans.sql_reports import sql_seasonal_gap_ranking
    for ranked in (reports.seasonal_gap_ranking(spark, folder), written, sql_seasonal_gap_ranking(spark, folder)):
        assert {r.city: (r.currentPosition, r.lastPosition) for r in ranked.collect()} == {"A": (1, 1), "B": (1, 1), "C": (2, 2)}
    assert {r.city: r.gap for r in reports.city_season_gaps(spark, folder).where("year = 2017").collect()}["C"] == pytest.approx(9e-8)
