"""Grid-cell spatial search agrees with brute force, across the antimeridian and the poles."""

import math
import random

import pytest

from meteolake.functions.geodesy import EARTH_RADIUS_KM
from meteolake.operators.components import connected_components
from meteolake.operators.geo import within_distance
from meteolake.plans import geography
from tests.tables import write_tables


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_within_distance_brute_force(spark):
    rng = random.Random(5)
    cities = [(f"c{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    cities += [("north", 89.9, 10.0), ("east", 0.0, 179.9), ("southish", -89.5, -120.0)]
    places = [(i, c[1] + rng.uniform(-1.2, 1.2), ((c[2] + rng.uniform(-1.2, 1.2) + 180) % 360) - 180)
              for i, c in enumerate(cities * 4)]
    places = [(i, max(-90.0, min(90.0, la)), lo) for i, la, lo in places]
    places += [(1000, 89.9, -170.0), (1001, 0.0, -179.9), (1002, -89.6, 60.0)]
    c = spark.createDataFrame(cities, "city string, latitude double, longitude double")
    p = spark.createDataFrame(places, "place_id long, latitude double, longitude double")
    got = {(r.city, r.place_id): r.distance_km for r in within_distance(c, p, 100.0, ["city"], ["place_id"]).collect()}
    expected = {(cn, pid): _km((la, lo), (pla, plo)) for cn, la, lo in cities for pid, pla, plo in places
                if _km((la, lo), (pla, plo)) <= 100.0}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)
    assert ("east", 1001) in got and ("north", 1000) in got


def test_geocode_across_antimeridian_and_ties(spark):
    attrs = [("East", 0.0, 179.9), ("Far", 10.0, 10.0), ("NoCoords", None, 5.0)]
    gaz = [(7, "West", 0.0, -179.9, "FJ", "Pacific/Fiji"), (3, "Near", 0.0, 179.5, "NZ", None),
           (9, "Twin", 0.0, -179.9, "TO", "Pacific/Tongatapu")]
    folder = write_tables(spark, zones=[], attributes=attrs, gazetteer=gaz)
    got = {r.city: (r.place_id, r.country) for r in geography.geocode_cities(spark, folder).collect()}
    assert got == {"East": (7, "FJ"), "Far": (None, None), "NoCoords": (None, None)}


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500, 501), (501, 500), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}
