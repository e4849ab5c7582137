"""Approximate nearest neighbours on a graph built by NN-descent.

Every vector starts with its best neighbours within a few random blocks.  In each
round the neighbours of a vector, in both directions, are introduced to each
other by Spark joins, and everyone keeps the best found so far.  Queries then
search greedily: from their own node they visit the neighbours of the best nodes
found, hop by hop, and share what they reach with the other queries of their block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table
from meteolake.llm.vectors import stack, usable_vectors
from meteolake.session import checkpoint

BLOCK = 1024  # nodes handled together in one group
PART = 1 << 16  # nodes that a search task holds at most, about
_HELD = 1 << 20  # scores held before the best are chosen
_EDGE = "node long, other long, score float"


def _best(node: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best distinct others of each node."""
    order = np.lexsort((other, -score, node))
    node, other, score = node[order], other[order], score[order]
    new = np.concatenate(([True], (node[1:] != node[:-1]) | (other[1:] != other[:-1])))[:len(node)]
    node, other, score = node[new], other[new], score[new]
    starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1]))[:len(node)])
    rank = np.arange(len(node)) - np.repeat(starts, np.diff(starts, append=len(node)))
    return pd.DataFrame({"node": node[rank < k], "other": other[rank < k], "score": score[rank < k]})


def _keep_best(edges: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    # Dealt by node once, for both steps.
    return (edges.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"))
            .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank"))


def _cogroup(left: DataFrame, right: DataFrame, function, schema: str, *keys: str) -> DataFrame:
    """``function`` on the rows of both tables with the same ``keys``."""
    # Tables that stem from one another share column identities, which a cogroup can't tell apart.
    right = right.select(*[F.col(c).alias(f"{c}_") for c in right.columns]).toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(function, schema)


def _block(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks)).cast("int")


def neighbour_graph(nodes: DataFrame, total: int, degree: int, rounds: int) -> DataFrame:
    """``node, other, score``: the ``degree`` best neighbours found of each of ``nodes`` (``node, vector``)."""
    n_blocks = -(-total // BLOCK)

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = stack(rows["vector"], np.float32), rows["node"].to_numpy()
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        k = min(degree, len(ids) - 1)
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
        return pd.DataFrame({"node": np.repeat(ids, k), "other": ids[top].ravel(),
                             "score": np.take_along_axis(scores, top, 1).ravel()})

    def introduce(key: tuple, edges: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        """Scores the neighbours of each pivot with each other; returns those better than what they have."""
        ids = known["node"].to_numpy()
        order = np.argsort(ids)
        ids, worst = ids[order], known["worst"].to_numpy()[order]
        x = stack(known["vector"], np.float32)[order]
        edges = edges.sort_values("pivot")
        at = np.searchsorted(ids, edges["node"].to_numpy())
        cuts = np.flatnonzero(np.diff(edges["pivot"].to_numpy())) + 1
        found, held = [], 0
        for near in np.split(at, cuts):
            scores = x[near] @ x[near].T
            i, j = np.nonzero(scores > worst[near][:, None])
            different = near[i] != near[j]
            i, j = i[different], j[different]
            found.append((near[i], near[j], scores[i, j]))
            held += len(i)
            if held > _HELD:  # what is not among a node's best here is not among its best at all
                best = _best(*(np.concatenate(c) for c in zip(*found)), degree)
                found, held = [tuple(best[c].to_numpy() for c in best)], 0
        best = _best(*(np.concatenate(c) for c in zip(*found)), degree)
        return best.assign(node=ids[best["node"].to_numpy(int)], other=ids[best["other"].to_numpy(int)])

    # Blocks drawn anew overlap, so that the graph isn't split along them.
    seeds = F.explode(F.array(*[F.lit(i) for i in range(3 if n_blocks > 1 else 1)]))
    graph = (nodes.withColumn("_seed", seeds).withColumn("_block", F.pmod(F.xxhash64("node", "_seed"), F.lit(n_blocks)))
             .groupBy("_seed", "_block").applyInPandas(within, _EDGE))
    for i in range(rounds):
        graph = checkpoint(_keep_best(graph, degree))

        forward = graph.select(F.col("node").alias("pivot"), F.col("other").alias("node"))
        # A node that many others point to introduces a random part of them each round.
        backward = (forward.select(F.col("node").alias("pivot"), F.col("pivot").alias("node"))
                    .withColumn("_rank", F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("node", F.lit(i)))))
                    .where(F.col("_rank") <= degree).drop("_rank"))
        edges = forward.unionByName(backward).distinct().withColumn("block", _block("pivot", n_blocks))
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).alias("worst"))
        known = (edges.select("block", "node").distinct().join(nodes.join(worst, "node", "left"), "node")
                 .withColumn("worst", F.coalesce("worst", F.lit(float("-inf")))))
        better = _cogroup(edges, known, introduce, _EDGE, "block")
        graph = graph.unionByName(better)
    return checkpoint(_keep_best(graph, degree))


def _search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, n_blocks: int, n_parts: int, beam: int, hops: int) -> DataFrame:
    """``query, node, score``: the ``beam`` best nodes that greedy search finds from each of ``queries`` (nodes).

    Queries search in blocks.  What one of a block reaches is scored for all of
    them, and is sent to the block once, in parts that a task can hold.
    """
    both = checkpoint(graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    block = _block("query", n_blocks).alias("block")
    own = F.aggregate(F.slice("asked", 1, F.size("asked") - 1), F.lit(0.0), lambda a, v: a + v * v).cast("float")
    asks = checkpoint(nodes.withColumnsRenamed({"node": "query", "vector": "asked"}).join(queries, "query"))
    found = asks.select("query", F.col("query").alias("node"), own.alias("score"), F.lit(True).alias("fresh"))
    asks = asks.select("query", "asked", block, F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    sent = None

    def visit(key: tuple, asks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asks) and len(known):
            ids, x, y = known["node"].to_numpy(), stack(known["vector"], np.float32), stack(asks["asked"], np.float32).copy()
            y[:, -1] = 0
            k, step = min(beam, len(ids)), max(1, _HELD // len(ids))
            for at in range(0, len(y), step):
                scores = y[at:at + step] @ x.T
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                parts.append(pd.DataFrame({"query": np.repeat(asks["query"].to_numpy()[at:at + step], k), "node": ids[top].ravel(),
                                           "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pd.concat(parts) if parts else pd.DataFrame({"query": [], "node": [], "score": []})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    for _ in range(hops):
        opened = found.where("fresh").select(block, "node").distinct()
        reached = opened.join(both, "node").select("block", F.col("other").alias("node")).distinct()
        if sent is not None:
            reached = reached.join(sent, ["block", "node"], "left_anti")
        reached = checkpoint(reached)
        sent = reached if sent is None else sent.unionByName(reached)
        scored = _cogroup(asks, reached.join(nodes, "node").withColumn("part", _block("node", n_parts)), visit,
                          "query long, node long, score float", "block", "part")
        merged = scored.withColumn("fresh", F.lit(True)).unionByName(found.withColumn("fresh", F.lit(False)))
        # Dealt by query once, for both steps.
        found = checkpoint(merged.repartition("query").groupBy("query", "node").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
                           .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= beam).drop("_rank"))
    return found.select("query", "node", "score")


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20, degree: int = 32, rounds: int = 5, beam: int = 256,
            hops: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of every row for which ``is_query`` holds.

    Nearness is the inner product in double precision; ties go to the smaller
    vec_id, and a query is not its own neighbour.  Vectors that cannot be
    compared take no part.  Equal vectors are one node of the graph, of which
    each query considers the ``k + 1`` smallest vec_ids.
    """
    usable = checkpoint(usable_vectors(embeddings))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    members = usable.withColumn("_rank", F.row_number().over(copies)).where(F.col("_rank") <= k + 1)
    members = checkpoint(members.withColumn("node", F.first("vec_id").over(copies)))
    distinct = members.where("vec_id = node")
    # Inner products rank like distances once every vector is brought to the same norm by one more component.
    norm = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    total, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    if not total:
        return _no_neighbours(embeddings)
    rest = F.sqrt(F.greatest(F.lit(longest) - norm, F.lit(0.0)))
    nodes = checkpoint(distinct.select("node", F.concat("vector", F.array(rest)).cast("array<float>").alias("vector")))
    graph = neighbour_graph(nodes, total, degree, rounds)
    asking = usable.where(is_query).join(distinct.select("vector", "node"), "vector").select("vec_id", "vector", "node")
    asking = checkpoint(asking.withColumnsRenamed({"vec_id": "query_id", "vector": "asked", "node": "query"}))
    starts = asking.select("query").distinct()
    parts = max(-(-total // PART), min(8, -(-total // BLOCK)))
    found = _search(starts, nodes, graph, max(1, -(-starts.count() // BLOCK)), parts, max(beam, 2 * k), hops)
    # Single precision chose the nodes; a few more than asked for make up for its rounding.
    close = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("_rank", F.row_number().over(close)).where(F.col("_rank") <= 2 * k).select("query", "node")
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(found, "query").join(members.select("node", "vec_id", "vector"), "node")
            .where("vec_id != query_id").select("query_id", "vec_id", product.alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _no_neighbours(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found of every 20th embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
