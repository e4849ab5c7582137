"""Packing documents into token sequences of fixed size by a grouping genetic algorithm.

Pieces are dealt into blocks of a few thousand.  On each block several islands
evolve packings: crossover injects whole well-filled bins of one parent into the
other, removes the bins that hold the same pieces, and best-fits what that
displaces.  Between epochs each island's best packing migrates to the next
island; the best packing of all islands is the block's result.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table
from meteolake.session import checkpoint

BLOCK = 4096  # pieces packed together
_PIECE = re.compile(r"[\S\x1c-\x1f]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit numbers, of pieces of text without white space.

    The vocabulary's tokens never span white space, so a text's ids are those of
    its pieces in a row.  Up to ``most`` pieces are remembered.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters, self.most = _byte_letters(), most

    def __missing__(self, piece: str) -> bytes:
        # Normalizing some letters, such as "İ", leaves a mark at their end that merges with what follows.
        if piece[-1] in ".," and piece[:-1].isalpha() and piece[-2] < "ɐ" and piece[-2] != "İ":
            return self[piece[:-1]] + self[piece[-1]]
        elif piece.isalpha() and (word := piece.lower()).isalpha() and max(word) < "ɐ":
            if word != piece and word in self:
                return self[word]
            # One word of composed Latin letters goes straight to the vocabulary's merges.
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            ids = b"".join([self.bytes[t.id] for t in tokens])
        else:
            ids = b"".join([self.bytes[i] for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])
        if len(self) < self.most:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # split() also takes the separators U+001C to U+001F for white space; the vocabulary has tokens for them.
        pieces = _PIECE.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's tokens, cut only where longer than ``capacity``.

    A document is the ids of its whole text and then ``end_id``; a null or empty
    text is that id alone.
    """
    path, end = vocabulary or default_vocabulary(), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fit(bins: list[list[int]], pieces: list[int], lengths: list[int], capacity: int) -> None:
    """Adds ``pieces``, longest first, each to the bin it fills best; opens bins as needed."""
    by_gap: dict[int, list[int]] = {}
    gaps = 0  # bit g is set if a bin has room for g more
    for i, b in enumerate(bins):
        gap = capacity - sum(map(lengths.__getitem__, b))
        by_gap.setdefault(gap, []).append(i)
        gaps |= 1 << gap
    for p in sorted(pieces, key=lengths.__getitem__, reverse=True):
        n = lengths[p]
        fitting = gaps >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            i = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[i].append(p)
        else:
            gap, i = capacity, len(bins)
            bins.append([p])
        by_gap.setdefault(gap - n, []).append(i)
        gaps |= 1 << (gap - n)


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then more uneven ones, whose room is easier to use."""
    return len(bins), -sum(sum(map(lengths.__getitem__, b)) ** 2 for b in bins)


def _crossover(a: list[list[int]], b: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    full = [x for x in b if sum(map(lengths.__getitem__, x)) >= 0.998 * capacity] or b
    injected = rng.sample(full, max(1, len(full) // 8))
    taken = {p for x in injected for p in x}
    child, displaced = [list(x) for x in injected], []
    for x in a:
        # Bins that share a piece go, and so do some that are far from full.
        if taken.isdisjoint(x) and (sum(map(lengths.__getitem__, x)) >= 0.99 * capacity or rng.random() < 0.5):
            child.append(list(x))
        else:
            displaced += [p for p in x if p not in taken]
    _best_fit(child, displaced, lengths, capacity)
    return child


def evolve(lengths: list[int], capacity: int, seed: int, known: list[list[int]], generations: int,
           population: int = 4) -> list[int]:
    """The bin number of each piece in the best packing found.

    ``known`` holds packings (bin numbers) to start from.  Pieces that fill a
    sequence have one of their own.  Stops early once no packing can be smaller.
    """
    rng = random.Random(seed)
    whole = [i for i, n in enumerate(lengths) if n >= capacity]
    rest = [i for i, n in enumerate(lengths) if n < capacity]
    fewest = -(-sum(lengths[i] for i in rest) // capacity)
    packings = []
    for numbers in known:
        bins: dict[int, list[int]] = {}
        for i in rest:
            bins.setdefault(numbers[i], []).append(i)
        packings.append(list(bins.values()))
    while len(packings) < population:
        # Some pieces are placed first, at random; the others best-fit around them.
        bins = []
        _best_fit(bins, rng.sample(rest, len(rest) * len(packings) // (2 * population)), lengths, capacity)
        placed = {p for b in bins for p in b}
        _best_fit(bins, [p for p in rest if p not in placed], lengths, capacity)
        packings.append(bins)
        if len(bins) <= fewest:
            break
    scored = sorted(((_fitness(b, lengths), i, b) for i, b in enumerate(packings)), key=lambda x: x[:2])
    for g in range(generations):
        if scored[0][0][0] <= fewest or len(scored) < 2:
            break
        a, b = rng.sample(scored, 2)
        child = _crossover(a[2], b[2], lengths, capacity, rng)
        scored = sorted([*scored, (_fitness(child, lengths), population + g, child)], key=lambda x: x[:2])[:population]
    numbers = [0] * len(lengths)
    for n, b in enumerate([*scored[0][2], *([i] for i in whole)]):
        for i in b:
            numbers[i] = n
    return numbers


def pack(pieces: DataFrame, key: list[str], capacity: int = 2048, islands: int = 3, epochs: int = 2,
         generations: int = 24) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and its place there.

    ``pieces`` has ``length`` (1 to ``capacity``) and columns ``key`` that tell
    its rows apart; rows that are equal in them may still repeat.  Sequences are
    gapless from 0.  An empty table gives an empty result.
    """
    pieces = checkpoint(pieces)
    n_blocks = max(1, -(-pieces.count() // BLOCK))
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(n_blocks)))
    blocks = checkpoint(dealt.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct("length", *[
        c for c in pieces.columns if c != "length"]))).alias("items")))
    state = (blocks.select("_block", F.col("items.length").alias("lengths"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumn("known", F.array().cast("array<array<int>>")).repartition(n_blocks * islands, "_block", "island"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["known"] = [evolve(row["lengths"], capacity, row["_block"] * islands + row["island"],
                                       row["known"], generations)]
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    for epoch in range(epochs):
        state = checkpoint(state.mapInArrow(run, state.schema))
        if epoch < epochs - 1:
            elite = state.select("_block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                 F.col("known").alias("elite"))
            state = (state.join(elite, ["_block", "island"])
                     .select("_block", "lengths", "island", F.concat("known", "elite").alias("known")))
    packing = F.col("known")[0]
    best = state.groupBy("_block").agg(F.min_by(packing, F.struct(F.array_max(packing), "island")).alias("bins"))
    placed = (blocks.join(best, "_block").select("_block", F.explode(F.arrays_zip("items", "bins")).alias("_p"))
              .select("_p.items.*", (F.col("_block") * (1 << 32) + F.col("_p.bins")).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy("length", *key).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of every piece of every document."""
    return (pack(token_pieces(docs, capacity, vocabulary), ["doc_id", "piece"], capacity)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
