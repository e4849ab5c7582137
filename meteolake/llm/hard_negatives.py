"""Hard negatives of anchor vectors: near, but of another label.

Vectors become integers, so that all scores are exact.  Anchors and candidates
meet in blocks of bounded size.  A task multiplies tiles of a block by Strassen's
method, which needs seven products of half-sized matrices instead of eight.  Of
each tile only the best rows per anchor are kept, in heaps that merge with those
of other tiles and blocks.  The first pass finds each anchor's positives, the
second the best candidates whose score lies in the window below each positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint

SCALE = 256
# Inner products of shorter vectors stay below 2**60 after scaling.
_LONGEST = float(1 << 22)
_LEAF = 16
_TILE = 512, 2048
_FLOAT_EXACT = 1 << 53

_POSITIVE = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE = _POSITIVE + ", negative_id long, negative_score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= _LEAF:
        if a.size and b.size and d * float(np.abs(a).max()) * float(np.abs(b).max()) < _FLOAT_EXACT:
            # Every sum is a whole number that a double holds exactly.
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, d % 2)))
    b = np.pad(b, ((0, d % 2), (0, n % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def merge_heaps(heap: tuple, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple:
    """The ``k`` best (owner, score, id) of each owner among those of ``heap`` and a tile.

    Row ``i`` of the tile belongs to owner ``i``.  Higher scores come first,
    equal ones by smaller id.
    """
    least = np.iinfo(np.int64).min
    if scores.shape[1] > k:
        bound = np.partition(np.where(allowed, scores, least), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= bound[:, None])
    row, column = np.nonzero(allowed)
    owner, score, found = (np.concatenate(c) for c in zip(heap, (row, scores[row, column], ids[column])))
    order = np.lexsort((found, -score, owner))
    owner, score, found = owner[order], score[order], found[order]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    return owner[kept], score[kept], found[kept]


_EMPTY = tuple(np.zeros(0, np.int64) for _ in range(3))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _tiles(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, Iterator[tuple]]]:
    """For each tile of anchors, its rows and (scores, ids, labels) of every tile of candidates.

    Rows of one anchor stand together and share a row of the product.
    """
    a, b = _matrix(anchors["vector"]), _matrix(candidates["vector"]).T
    own, ids, labels = (c.to_numpy() for c in (anchors["vec_id"], candidates["vec_id"], candidates["label"]))
    high, wide = _TILE
    for i in range(0, len(a), high):
        tile = slice(i, i + high)
        _, first, row = np.unique(own[tile], return_index=True, return_inverse=True)
        yield tile, ((multiply(a[tile][first], b[:, j:j + wide])[row], ids[j:j + wide], labels[j:j + wide])
                     for j in range(0, len(ids), wide))


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = [_EMPTY]
        for tile, tiles in _tiles(anchors, candidates) if len(candidates) and len(anchors) else ():
            heap, own = _EMPTY, anchors["vec_id"].to_numpy()[tile]
            for scores, ids, _ in tiles:
                heap = merge_heaps(heap, scores, ids, own[:, None] != ids, k)
            parts.append((own[heap[0]], heap[2], heap[1]))
        return pa.table([np.concatenate(c) for c in zip(*parts)], names=["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("vec_id")
        parts = [(*_EMPTY, *_EMPTY[:2])]
        for tile, tiles in _tiles(anchors, candidates) if len(candidates) and len(anchors) else ():
            own, label, positive, bound = (anchors[c].to_numpy()[tile] for c in ("vec_id", "label", "positive_id", "positive_score"))
            heap = _EMPTY
            for scores, ids, labels in tiles:
                window = (label[:, None] != labels) & (low * bound[:, None] <= high * scores) & (scores <= bound[:, None])
                heap = merge_heaps(heap, scores, ids, window, k)
            parts.append((own[heap[0]], positive[heap[0]], bound[heap[0]], heap[2], heap[1]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([np.concatenate(c) for c in zip(*parts)], names=names)
    return run


def _blocks(count: int, size: int) -> int:
    return max(1, -(-count // size))


def _in_blocks(anchors: DataFrame, candidates: DataFrame, groups: int, slices: int, run: Callable, schema: str,
               same_label: bool) -> DataFrame:
    """``run`` on every pair of a group of anchors and a slice of candidates."""
    keys = ["group", "slice", *(["of_label"] if same_label else [])]
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", F.col("label").alias("of_label"), part(groups).alias("group")).withColumn("slice", every(slices))
    # Both sides may come from one table; new names for the columns tell them apart.
    right = (candidates.select(*(F.col(c).alias(c) for c in candidates.columns), F.col("label").alias("of_label"), part(slices).alias("slice"))
             .withColumn("group", every(groups)))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _first(rows: DataFrame, owner: list[str], kind: str, k: int) -> DataFrame:
    """The heaps of all blocks merged: the ``k`` best rows of each owner, with their rank."""
    best = Window.partitionBy(*owner).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(256 * x)`` of the rows that take part.

    Left out are rows with a null vec_id, label or vector, with null or
    non-finite components, of another than the most common length, and vectors
    longer than 2**22, whose scores would not fit 64 bits.  Of rows that share a
    vec_id the first by label and vector takes part.
    """
    x = F.col("x")
    sound = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                               F.col("embedding").cast("array<double>").alias("x")).dropna()
             .where((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v))))
    sound = sound.where(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v) < _LONGEST ** 2)
    length = sound.agg(F.mode(F.size(x), True)).first()[0]
    whole = F.struct("label", F.transform(x, lambda v: F.floor(v * SCALE).cast("long")).alias("vector"))
    return sound.where(F.size(x) == F.lit(length)).groupBy("vec_id").agg(F.min(whole).alias("row")).select("vec_id", "row.*")


def mine_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
                   anchors_per_block: int = 4096, rows_per_block: int = 65536) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its nearest other rows of the same label.  For
    each, the negatives are the nearest rows of another label whose score is at
    least ``window[0] / window[1]`` of the positive's and at most equal to it.
    Nearness is the inner product; ties go to the smaller vec_id.  Anchors
    without positives, and positives without rows in their window, are absent.
    ``embeddings`` has ``vec_id, embedding, label``; see :func:`whole_vectors`
    for the rows that take part.
    """
    rows = checkpoint(whole_vectors(embeddings))
    anchors = rows.where(is_anchor)
    slices, n_anchors = _blocks(rows.count(), rows_per_block), anchors.count()
    near = _in_blocks(anchors, rows, _blocks(n_anchors, anchors_per_block), slices, _positives(positives), _POSITIVE, same_label=True)
    near = checkpoint(_first(near, ["anchor_id"], "positive", positives).drop("rank"))
    paired = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _in_blocks(paired, rows, _blocks(n_anchors * positives, anchors_per_block), slices, _negatives(negatives, *window),
                       _NEGATIVE, same_label=False)
    return (_first(found, ["anchor_id", "positive_id"], "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
