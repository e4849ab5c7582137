"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the UTF-8 bytes of each text and a chunk ends where its
top bits are zero or where it is the least of its surroundings, which also cuts
periodic text.  Cuts depend on the bytes nearby only: text inserted elsewhere
does not move them, and a repeated passage is cut alike wherever it stands.
Equal chunks meet by digest; neighbouring repeated chunks of a document make a
passage, which then grows at both ends as far as its bytes equal those of the
first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table
from meteolake.session import checkpoint

_GEAR = np.random.default_rng(20_240_229).integers(0, 1 << 32, 256, dtype=np.uint32)
_WINDOW = 32
_AROUND = 32  # a cut is the least hash of so many bytes on either side
_REACH = 512  # bytes compared first where a passage grows; chunks are hardly ever as long
_FEW = 50_000  # passage ends, of some 30 bytes each, that are broadcast


def chunk_ends(data: bytes, mean_bits: int, least: int) -> np.ndarray:
    """End offsets of the chunks of ``data``, which are ``least`` bytes or longer but for the last one.

    With a 32-bit hash shifted left once a byte, a byte leaves the hash after 32
    steps, so the rolling hash is a sum over a window and is computed for all
    places at once by doubling the window.
    """
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < _WINDOW and span < len(rolled):
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled, span = longer, 2 * span
    nearby, span = np.pad(rolled, _AROUND, constant_values=(1 << 32) - 1), 1
    while span <= _AROUND:
        nearby, span = np.minimum(nearby[:-span], nearby[span:]), 2 * span
    cuts = (rolled >> np.uint32(32 - mean_bits) == 0) | (rolled == nearby[:len(rolled)])
    ends, last = [], 0
    for end in (np.flatnonzero(cuts) + 1).tolist():
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not inside a character
            end += 1
        if end - last >= least:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return np.array(ends, np.int64)


def chunks(docs: DataFrame, mean_bits: int = 5, least: int = 16) -> DataFrame:
    """``doc_id, start, end, digest`` of every chunk of every text; offsets in UTF-8 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, starts, stops, digests = [], [], [], []
                for i, text in zip(batch.column(0)[at:at + 256].to_pylist(), batch.column(1)[at:at + 256].to_pylist()):
                    data = (text or "").encode("utf-8", "replace")
                    ends = chunk_ends(data, mean_bits, least).tolist() if data else []
                    begins = [0, *ends[:-1]] if ends else []
                    ids += [i] * len(ends)
                    starts += begins
                    stops += ends
                    digests += map(xxhash.xxh3_64_intdigest, map(data.__getitem__, map(slice, begins, ends)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                     pa.array(np.array(digests, np.uint64).view(np.int64))], ["doc_id", "start", "end", "digest"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.where("doc_id is not null").mapInArrow(run, "doc_id long, start int, end int, digest long")


def _runs(parts: DataFrame, *more: Column) -> DataFrame:
    """Joins the parts of each document that touch or overlap."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (parts.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order)).groupBy("doc_id", "_run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
                 F.max("n_copies").alias("n_copies"), *more).drop("_run"))


def _beside(docs: DataFrame, places: DataFrame, reach: int, few: bool) -> DataFrame:
    """``doc_id, at, back, bytes``: up to ``reach`` bytes before (``back``) or after each of ``places`` (``doc_id, at, back``).

    ``few`` places are sent to the texts, which then need no shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, places = (c[i].as_py() for c in batch.columns)
                data = text.encode("utf-8", "replace")
                at, back = [p["at"] for p in places], [p["back"] for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(places), pa.int64()), pa.array(at, pa.int32()), pa.array(back),
                     pa.array([data[max(0, p - reach):p] if b else data[p:p + reach] for p, b in zip(at, back)], pa.binary())],
                    ["doc_id", "at", "back", "bytes"])

    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("at", "back")).alias("places"))
    if few:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(wanted, "doc_id").mapInArrow(run, "doc_id long, at int, back boolean, bytes binary")


def _shared(own: bytes, first: bytes, backwards: bool) -> int:
    """How many bytes, in whole characters, both have in common from the start, or ``backwards`` from the end."""
    if backwards:
        n = len(commonprefix([own[::-1], first[::-1]]))
        while n and own[len(own) - n] & 0xC0 == 0x80:
            n -= 1
    else:
        n = len(commonprefix([own, first]))
        while 0 < n < len(own) and own[n] & 0xC0 == 0x80:
            n -= 1
    return n


def _compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``more``, the length of what ``own`` and ``first`` share, in their place."""
    kept = [c for c in pairs.columns if c not in ("own", "first")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = map(_shared, *(batch[c].to_pylist() for c in ("own", "first", "back")))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(more, pa.int32())], [*kept, "more"])

    return pairs.mapInArrow(run, ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in kept) + ", more int")


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with ``start`` and ``end`` moved outwards over the bytes that equal those around the first place."""
    side = lambda back, at, first, at2: F.struct(F.lit(back).alias("back"), F.col(at).alias("at"), F.col(f"{first}.doc_id").alias("doc2"),
                                                 F.col(at2).alias("at2"))
    ends = checkpoint(runs.select("*", F.explode(F.array(side(True, "start", "head", "head.start"), side(False, "end", "tail", "tail.end"))).alias("e"))
                      .select("doc_id", "start", "end", "first_doc_id", "n_copies", "e.*"))
    grown, reach, few = [], _REACH, ends.count() <= _FEW
    while True:
        beside = checkpoint(_beside(docs, ends.select("doc_id", "at", "back").unionByName(
            ends.select(F.col("doc2").alias("doc_id"), F.col("at2").alias("at"), "back")), reach, few))
        both = (ends.join(beside.withColumnRenamed("bytes", "own"), ["doc_id", "at", "back"])
                .join(beside.withColumnsRenamed({"doc_id": "doc2", "at": "at2", "bytes": "first"}), ["doc2", "at2", "back"]))
        step = F.when(F.col("back"), -F.col("more")).otherwise(F.col("more"))
        moved = checkpoint(_compared(both).withColumn("at", F.col("at") + step).withColumn("at2", F.col("at2") + step))
        grown.append(moved.select("doc_id", F.least("start", "at").alias("start"), F.greatest("end", "at").alias("end"), "first_doc_id", "n_copies"))
        # A character can be cut where the bytes end.  The few ends that go on, in long periodic texts, take longer steps.
        ends = moved.where(F.col("more") > reach - 4).drop("more")
        left = ends.count()
        if not left:
            return reduce(DataFrame.unionByName, grown)
        reach, few = 16 * reach, left <= _FEW


def find_repeated_passages(docs: DataFrame, mean_bits: int = 5, least: int = 16, least_passage: int = 120) -> DataFrame:
    """Passages that also stand in an earlier place: ``doc_id, start, end, first_doc_id, n_copies``.

    The first place of a chunk, by doc_id and offset, keeps it; every other one
    counts as repeated.  Runs of repeated chunks, grown over the equal bytes at
    their ends, of at least ``least_passage`` bytes are returned, with the smallest
    doc_id that keeps part of them and the largest number of places of a chunk in
    them.  Offsets are UTF-8 bytes of the
    text.  Null and empty texts have no passages; rows with a null doc_id are
    left out.
    """
    found = chunks(docs, mean_bits, least)
    place = F.struct("doc_id", "start")
    repeated = (found.groupBy("digest").agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("first_doc_id"),
                                            F.min(place).alias("first"))
                .where("n_copies > 1"))
    later = found.join(repeated, "digest").where(place > F.col("first"))
    place = F.struct(F.col("first.doc_id"), F.col("first.start"), (F.col("first.start") + F.col("end") - F.col("start")).alias("end"))
    runs = _runs(later, F.min_by(place, "start").alias("head"), F.max_by(place, "end").alias("tail"))
    return _runs(_grown(docs, runs)).where(F.col("end") - F.col("start") >= least_passage)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 120 bytes or more that repeat text of another place; shorter than about 50 words, some are missed."""
    return find_repeated_passages(read_table(spark, folder, "documents"))
