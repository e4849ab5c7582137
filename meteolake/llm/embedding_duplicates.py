"""Near-duplicate vectors by a cover tree and a dual traversal of its nodes.

The tree is grown on a bounded sample.  Each level halves the radius of the level
above, and a node is opened only where vectors gather; the others stay with it.
Every vector goes to the finest node that covers it.  Covering radii are measured
on all vectors, so the bounds hold whatever the sample was.  The traversal starts
with all pairs of roots, drops each pair of nodes whose distance less both radii is
beyond the threshold, and opens the wider node of the others.  Vectors are compared
in the pairs that are left; those of a node narrower than the threshold are linked
without comparing them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table
from meteolake.llm.vectors import stack, usable_vectors
from meteolake.operators.components import connected_components
from meteolake.session import checkpoint

_SLACK = 1e-6
_SENT = 1 << 15  # vectors handed on at once
_COMPARED = 1 << 23  # pairs compared at once


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T))


def _net(gaps: np.ndarray, left: np.ndarray, radius: float) -> np.ndarray:
    """Those of ``left`` of which no two are within ``radius`` and one is near every other; ``gaps`` holds all distances."""
    centres = []
    while len(left):
        centres.append(left[0])
        left = left[gaps[left[0], left] > radius]
    return np.array(centres, int)


def grow_tree(sample: np.ndarray, n_roots: int, reach: float, crowd: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, parents (-1 for roots) and radii of a cover tree's nodes, parents first.

    Roots have radius 1 but take all vectors; there are ``n_roots`` at most.  A
    node has a child of half its radius wherever that holds ``crowd`` sampled
    vectors or more; the last level has radius ``reach / 2``.
    """
    gaps = _distances(sample, sample)
    np.fill_diagonal(gaps, 0)
    roots = _net(gaps, np.arange(len(sample)), 1.0)[:n_roots]
    nearest = gaps[:, roots].argmin(1)
    nodes = [(c, -1, 1.0, np.flatnonzero(nearest == i)) for i, c in enumerate(roots)]
    for at, (_, _, radius, members) in enumerate(nodes):  # grows while it is read
        if radius > reach / 2:
            finer = max(radius / 2, reach / 2)
            net = _net(gaps, members, finer)
            inside = net[gaps[np.ix_(members, net)].argmin(1)]
            for c in net:
                held = members[inside == c]
                if len(held) >= crowd:
                    nodes.append((c, at, finer, held))
    centres, parents, radii, _ = zip(*nodes)
    return sample[list(centres)], np.array(parents), np.array(radii)


def _assign(points: np.ndarray, centres: np.ndarray, parents: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The finest node that covers each point, the nearest of several, and the distances to all centres."""
    distances = _distances(points, centres)
    usable = np.where((distances <= radii - _SLACK) | (parents < 0), distances, np.inf)
    return (usable + 10 * radii).argmin(1), distances


def near_cells(centres: np.ndarray, parents: np.ndarray, radius: np.ndarray, reach: float) -> np.ndarray:
    """For each pair of nodes whether vectors that stay with them can be within ``reach``.

    ``radius`` covers the vectors that stay with a node, and is ``-inf`` if none
    do.  They are a child of their own, numbered from the number of nodes on.
    """
    n = len(centres)
    gaps = _distances(centres, centres)
    wide = np.concatenate([radius, radius])
    children = [[n + i] for i in range(n)]
    for i in range(n - 1, -1, -1):
        if parents[i] >= 0:
            wide[parents[i]] = max(wide[parents[i]], gaps[parents[i], i] + wide[i])
            children[parents[i]].append(i)
    count = np.array([len(c) for c in children])
    start, flat = np.cumsum(count) - count, np.concatenate(children)
    found = np.zeros((n, n), bool)
    roots = np.flatnonzero(parents < 0)
    a, b = np.repeat(roots, len(roots)), np.tile(roots, len(roots))
    while len(a):
        near = gaps[a % n, b % n] - wide[a] - wide[b] <= reach + _SLACK
        ended = (a >= n) & (b >= n)
        found[a[near & ended] - n, b[near & ended] - n] = True
        a, b = a[near & ~ended], b[near & ~ended]
        swap = (a >= n) | ((b < n) & (wide[b] > wide[a]))
        opened, b = np.where(swap, b, a), np.where(swap, a, b)
        times = count[opened]
        a = flat[np.repeat(start[opened] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        b = np.repeat(b, times)
    return found | found.T


def block_size(total: int) -> int:
    """How many vectors are compared with as many others in one task.

    Without clusters each vector is sent to every block, so blocks grow with the
    table and their number stays small, up to what a task can hold.
    """
    return min(max(4096, -(-total // 24)), 32_768)


def link_vectors(embeddings: DataFrame, threshold: float = 0.95, most_sampled: int = 4096, block: int | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings``.

    Vectors link when their cosine, in double precision, is ``threshold`` or
    more.  ``component_id`` is the smallest vec_id reachable and ``kept`` marks
    that vector.  Vectors that cannot be compared link with nothing.  Repeated
    rows link with each other; rows that share a vec_id must be copies.
    """
    reach = float(np.sqrt(2 - 2 * threshold))
    unit = F.transform("vector", lambda v: v / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    # Equal vectors are one point that counts as often as it occurs.
    points = checkpoint(usable_vectors(embeddings).groupBy("vector").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
                        .select("point", "copies", unit.alias("unit")))
    total = points.count()
    if not total:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"))
    block = block or block_size(total)
    sample = stack(points.orderBy(F.xxhash64("point")).limit(most_sampled).toPandas()["unit"])
    centres, parents, radii = grow_tree(sample, -(-total // block), reach)
    narrow = radii <= reach / 2

    def place(batches):
        for rows in batches:
            cells, distances = _assign(stack(rows["unit"]), centres, parents, radii)
            yield pd.DataFrame({"point": rows["point"], "copies": rows["copies"], "unit": rows["unit"], "cell": cells,
                                "distance": distances[np.arange(len(rows)), cells]})

    placed = checkpoint(points.mapInPandas(place, "point long, copies long, unit array<double>, cell int, distance double"))
    # One row per node: a bounded number of crowded ones, and one root per block of vectors.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.sum("copies").alias("copies"), F.max("distance").alias("radius"),
                                       F.min("point").alias("first")).toPandas()
    radius, parts = np.full(len(centres), -np.inf), np.zeros(len(centres), int)
    radius[cells["cell"]], parts[cells["cell"]] = cells["radius"], -(-cells["n"] // block)
    first_block = np.concatenate(([0], np.cumsum(parts)))
    sizes, firsts = dict(zip(cells["cell"], cells["copies"])), dict(zip(cells["cell"], cells["first"]))
    near = near_cells(centres, parents, radius, reach)

    def visit(batches):
        """Sends each vector to the block pairs in which it may have a link."""
        for rows in batches:
            own = rows["cell"].to_numpy()
            _, distances = _assign(stack(rows["unit"]), centres, parents, radii)
            meets = (distances - radius <= reach + _SLACK) & near[own]
            meets[np.arange(len(rows)), own] = ~narrow[own]
            row, cell = np.nonzero(meets)
            times = parts[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            other = first_block[cell] + np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
            mine = (first_block[own] + rows["point"].to_numpy() % parts[own])[row]
            low, high = np.minimum(mine, other), np.maximum(mine, other)
            for at in range(0, len(row), _SENT):
                part = slice(at, at + _SENT)
                yield pd.DataFrame({"low": low[part], "high": high[part], "block": mine[part]}).join(
                    rows[["point", "copies", "unit"]].iloc[row[part]].reset_index(drop=True))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector of a block pair, counted, and the smallest vector it links with."""
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        a, b = rows[rows["block"] == low], rows[rows["block"] == high]
        out = [pd.DataFrame({"point": [], "other": [], "n": []})]
        if len(a) and len(b):
            x, y = stack(a["unit"]), stack(b["unit"])
            step = max(1, _COMPARED // len(y))
            for at in range(0, len(x), step):
                i, j = np.nonzero(x[at:at + step] @ y.T >= threshold)
                p, q = a["point"].to_numpy()[i + at], b["point"].to_numpy()[j]
                pairs = pd.DataFrame({"point": p, "other": q, "n": b["copies"].to_numpy()[j]})[p != q]
                if low != high:
                    pairs = pd.concat([pairs, pd.DataFrame({"point": q, "other": p, "n": a["copies"].to_numpy()[i + at]})])
                if len(pairs):
                    out.append(connect(pairs))
        return pd.concat(out)

    def connect(pairs: pd.DataFrame) -> pd.DataFrame:
        """Per vector the sum of ``n`` and the smallest vector that ``pairs`` connect it with."""
        both = pd.concat([pairs, pairs.rename(columns={"point": "other", "other": "point"})])
        root = both.groupby("point")["other"].min()
        root = pd.Series(np.minimum(root.to_numpy(), root.index.to_numpy()), root.index)
        while True:
            reached = root.reindex(both["other"]).to_numpy()
            best = pd.Series(reached, both["point"]).groupby(level=0).min().reindex(root.index)
            best = np.minimum(root.to_numpy(), best.to_numpy())
            if (best == root.to_numpy()).all():
                break
            root = pd.Series(best, root.index)
        n = pairs.groupby("point")["n"].sum()
        return pd.DataFrame({"point": root.index, "other": root.to_numpy(), "n": n.reindex(root.index, fill_value=0).to_numpy()})

    pairs = placed.mapInPandas(visit, "low long, high long, block long, point long, copies long, unit array<double>")
    links = checkpoint(pairs.groupBy("low", "high").applyInPandas(compare, "point long, other long, n long"))
    spark = embeddings.sparkSession
    covered = [(int(c), int(sizes[c]), int(firsts[c])) for c in np.flatnonzero(narrow) if c in sizes]
    inside = (placed.join(F.broadcast(spark.createDataFrame(covered, "cell int, _all long, other long")), "cell")
              .select("point", "other", (F.col("_all") - F.col("copies")).alias("n")))
    links = links.unionByName(inside)
    counts = links.groupBy("point").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "point", "other").withColumnsRenamed({"node": "point", "component": "root"})
    joined = (points.select("point", "copies").join(counts, "point", "left").join(groups, "point", "left")
              .select("point", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "point").alias("root")))
    first = usable_vectors(embeddings).groupBy("vector").agg(F.min("vec_id").alias("point"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    # Rows without a vec_id take no part.
    found = (rows.join(first, (rows.vector == first.vector) & rows.vec_id.isNotNull(), "left").select("vec_id", "point")
             .join(joined, "point", "left"))
    root = F.coalesce("root", "vec_id")
    return found.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.95 or more."""
    return link_vectors(read_table(spark, folder, "embeddings"))
