"""Spatial joins on the sphere without a cross join.

Points become unit vectors and are bucketed in cubic cells as wide as the
chord of the search radius.  Two points within the radius differ by at most
one cell along each axis, so each point of the (smaller) probing side is
copied to its 27 neighbouring cells and equi-joined with the other side on
the cell.  This is exact at the antimeridian and the poles, because cells
live in 3-D space rather than in latitude and longitude.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.geodesy import chord_for_km, great_circle_km, unit_vector

# Cells are made slightly wider than the chord so rounding never loses a pair.
_CELL_MARGIN = 1.0 + 1e-9


def _cells(df: DataFrame, lat: str, lon: str, width: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({
        "_cx": F.floor(x / width), "_cy": F.floor(y / width), "_cz": F.floor(z / width)})


def within_distance(probe: DataFrame, points: DataFrame, max_km: float,
                    probe_cols: Sequence[str], point_cols: Sequence[str],
                    lat: str = "latitude", lon: str = "longitude",
                    distance: str = "distance_km") -> DataFrame:
    """Every (probe, point) pair at most ``max_km`` apart, with their distance.

    Both inputs carry ``lat``/``lon`` in degrees; rows with a null coordinate
    never match.  Output columns: ``probe_cols``, ``point_cols`` and
    ``distance``; pass disjoint column names.
    """
    width = chord_for_km(max_km) * _CELL_MARGIN
    p = _cells(probe.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
               .select(*probe_cols, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")),
               "_plat", "_plon", width)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    p = (p.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
         .withColumn("_dz", F.explode(offsets))
         .select(*probe_cols, "_plat", "_plon",
                 (F.col("_cx") + F.col("_dx")).alias("_cx"), (F.col("_cy") + F.col("_dy")).alias("_cy"),
                 (F.col("_cz") + F.col("_dz")).alias("_cz")))
    q = _cells(points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
               .select(*point_cols, F.col(lat).alias("_qlat"), F.col(lon).alias("_qlon")),
               "_qlat", "_qlon", width)
    d = great_circle_km(F.col("_plat"), F.col("_plon"), F.col("_qlat"), F.col("_qlon"))
    return (p.join(q, ["_cx", "_cy", "_cz"])
            .withColumn(distance, d)
            .where(F.col(distance) <= max_km)
            .select(*probe_cols, *point_cols, distance))


def nearest_within(probe: DataFrame, points: DataFrame, max_km: float, key: str,
                   point_id: str, point_cols: Sequence[str] = (),
                   distance: str = "distance_km") -> DataFrame:
    """The nearest point within ``max_km`` of each ``key`` of ``probe``.

    Equal distances go to the smaller ``point_id``.  Returns ``key``,
    ``point_id``, ``distance`` and ``point_cols`` for keys with a match.
    """
    pairs = within_distance(probe, points, max_km, [key], [point_id, *point_cols], distance=distance)
    best = F.min_by(F.struct(point_id, distance, *point_cols), F.struct(distance, point_id))
    return pairs.groupBy(key).agg(best.alias("_m")).select(key, "_m.*")
