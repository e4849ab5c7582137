"""City tables: the validated dimension, their problems, geocoding against a
gazetteer, places near cities and regional groups of neighbouring cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.dimension import city_dimension as build_dimension
from meteolake.operators.dimension import observed_cities, require_cities
from meteolake.operators.components import connected_components
from meteolake.operators.geo import nearest_within, within_distance
from meteolake.sources.tables import (
    read_city_attributes, read_city_zones, read_gazetteer, read_observations,
)

GEOCODE_MAX_KM = 100.0
NEIGHBOUR_KM = 50.0


def city_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """One country and time zone per city; fails on conflicting entries and on
    feed cities missing from the dimension, naming the city."""
    dim = build_dimension(read_city_zones(spark, input_dir))
    return require_cities(observed_cities(read_observations(spark, input_dir)), dim)


def validate_city_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every city-table problem as (issue, city); no rows means clean."""
    feed = observed_cities(read_observations(spark, input_dir))
    zones = read_city_zones(spark, input_dir).distinct()
    attrs = read_city_attributes(spark, input_dir).distinct()

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("issue"), "city")

    parts = [
        issue(feed.join(zones.select("city"), "city", "left_anti"), "missing_zone"),
        issue(feed.join(attrs.select("city"), "city", "left_anti"), "missing_attributes"),
        issue(zones.groupBy("city").count().where("count > 1"), "conflicting_zone"),
        issue(attrs.groupBy("city").count().where("count > 1"), "conflicting_attributes"),
        issue(attrs.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select("city"),
              "null_coordinates"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _cities(spark, input_dir) -> DataFrame:
    return read_city_attributes(spark, input_dir).distinct()


def gazetteer_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """The gazetteer as :func:`geocode` takes it."""
    g = read_gazetteer(spark, input_dir)
    return g.select("place_id", "latitude", "longitude", F.col("country").alias("place_country"),
                    F.col("timezone").alias("place_timezone"))


def geocode(cities: DataFrame, places: DataFrame, max_km: float = GEOCODE_MAX_KM) -> DataFrame:
    """``city, place_id, distance_km, country, timezone`` of the nearest place
    within ``max_km``; all four null when there is none."""
    best = nearest_within(cities, places, max_km, "city", "place_id",
                          ["place_country", "place_timezone"])
    return (cities.select("city").distinct().join(best, "city", "left")
            .select("city", "place_id", "distance_km", F.col("place_country").alias("country"),
                    F.col("place_timezone").alias("timezone")))


def geocode_cities(spark: SparkSession, input_dir: str, max_km: float = GEOCODE_MAX_KM) -> DataFrame:
    """Each city's country and time zone from its nearest gazetteer place within 100 km."""
    return geocode(_cities(spark, input_dir), gazetteer_places(spark, input_dir), max_km)


def cities_within_radius(spark: SparkSession, input_dir: str, max_km: float = GEOCODE_MAX_KM) -> DataFrame:
    """Every gazetteer place within 100 km of each city, with its distance."""
    return within_distance(_cities(spark, input_dir), gazetteer_places(spark, input_dir), max_km,
                           ["city"], ["place_id"])


def zone_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cities whose dimension country or zone differs from their nearest gazetteer place."""
    dim = read_city_zones(spark, input_dir).distinct()
    geo = geocode_cities(spark, input_dir).where(F.col("place_id").isNotNull()).select(
        "city", "place_id", F.col("country").alias("place_country"),
        F.col("timezone").alias("place_timezone"), "distance_km")
    differs = ((F.col("country") != F.col("place_country"))
               | ~F.col("timezone").eqNullSafe(F.col("place_timezone")))
    return (dim.join(geo, "city").where(differs)
            .select("city", "country", "timezone", "place_id", "place_country", "place_timezone",
                    "distance_km"))


def regional_city_groups(spark: SparkSession, input_dir: str, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Groups of cities linked by chains of neighbours at most ``max_km`` apart.

    ``group_city`` is the group's smallest name (binary order) and
    ``group_size`` its number of cities; a city without neighbours is a group
    of one.
    """
    cities = _cities(spark, input_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    other = cities.select(F.col("city").alias("other"), "latitude", "longitude")
    edges = (within_distance(cities, other, max_km, ["city"], ["other"])
             .where(F.col("city") < F.col("other"))
             .select(F.col("city").alias("src"), F.col("other").alias("dst")))
    groups = connected_components(edges).withColumnRenamed("node", "v")
    labels = (cities.select(F.col("city").alias("v")).distinct().join(groups, "v", "left")
              .select("v", F.coalesce("component", "v").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("v").alias("city"), F.col("label").alias("group_city"),
                                              "group_size")
