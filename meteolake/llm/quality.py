"""Quality rules: plain counts of a text and its likeness to trusted texts.

Trusted texts and the whole corpus each get a multinomial over hashed n-grams of
bytes.  A document's score is the mean logarithm of the ratio of the two over its
n-grams, so that length plays no part.  Text that the corpus holds more often than
the trusted texts do, such as symbol noise, link lists and shouting, scores low.
Trusted texts count by the corpus's share of their language, so that no language
is taken for noise.  A document passes from a fixed score on; nothing is drawn by
chance.

Tasks work on the bytes of many texts at once.  Words, lines and runs of words are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table

NGRAM = 2  # bytes
BUCKET_BITS = 12
WINDOW = 8  # words
# Log ratios become whole numbers, so that sums don't depend on their order.
SCALE = 1 << 16
_CHUNK = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE, _SYMBOL = (np.isin(np.arange(256), np.frombuffer(b, np.uint8)) for b in (b" \t\n\v\f\r", b"#*$%&|<>"))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def texts_of(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows of about 4 MB: their place, the bytes of their texts and where each text begins; nulls are empty.

    A longer text is a run of its own.
    """
    column = column.fill_null("")
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + _CHUNK, "right")) - 1)
        yield slice(i, j), data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each span of bytes, from sums over all bytes before its ends."""
    up, down = _powers(1 << max(len(data), _CHUNK).bit_length())
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    return _mixed((total[end] - total[start]) * down[start])


def count_text(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The columns ``COUNTS`` of the texts that begin at ``at``, one row each."""
    n = len(at) - 1
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][at])
    owner = lambda places: np.searchsorted(at, places, "right") - 1
    salted = lambda hashes, text: _mixed(hashes + text.astype(np.uint64) * np.uint64(_BASE))

    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    word = ~_WHITE[data]
    begins = np.flatnonzero(word & (np.r_[True, ~word[:-1]][:len(data)] | edge[:-1]))
    ends = np.flatnonzero(word & (np.r_[~word[1:], True][:len(data)] | edge[1:])) + 1
    text = owner(begins)

    # A line ends before its \n or at the end of its text.
    breaks = np.flatnonzero(data == 10)
    start, end = np.sort(np.r_[at[:-1], breaks + 1]), np.sort(np.r_[breaks, at[1:]])
    filled = np.searchsorted(begins, end) > np.searchsorted(begins, start)
    start, end = start[filled], end[filled]
    lines = owner(start)
    _, first = np.unique(salted(span_hashes(data, start, end), lines), return_index=True)
    repeated_lines = np.bincount(lines, minlength=n) - np.bincount(lines[first], minlength=n)

    repeat_words = np.zeros(n, np.int64)
    if len(begins) >= WINDOW:
        hashes, last = span_hashes(data, begins, ends), len(begins) - WINDOW + 1
        up, _ = _powers(WINDOW)
        windows = sum(hashes[i:last + i] * up[i] for i in range(WINDOW))
        whole = np.flatnonzero(text[:last] == text[WINDOW - 1:])
        _, which, times = np.unique(salted(windows[whole], text[whole]), return_inverse=True, return_counts=True)
        twice = whole[times[which] > 1]
        cover = np.zeros(len(begins) + 1, np.int64)
        cover[twice] += 1
        cover[twice + WINDOW] -= 1
        repeat_words = np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=n)
    return np.stack([np.bincount(text, minlength=n), per_text(word & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]),
                     repeated_lines, repeat_words], 1)


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte, and whether it lies within one text."""
    code = np.zeros(len(data), np.uint32)
    for i in range(NGRAM):
        code[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    within = np.zeros(len(data) + 1, np.int64)
    np.add.at(within, at[:-1], 1)
    np.add.at(within, np.maximum(at[1:] - NGRAM + 1, at[:-1]), -1)
    return (code * np.uint32(_BASE & 0xFFFFFFFF)) >> np.uint32(32 - BUCKET_BITS), np.cumsum(within)[:-1] > 0


def _language() -> Column:
    """The language as one of 64 numbers, so that tables of languages stay small."""
    return F.pmod(F.xxhash64("lang"), F.lit(64)).cast("int")


def log_ratios(texts: DataFrame, ids: DataFrame) -> tuple[np.ndarray, list[int]]:
    """For each bucket of n-grams, the scaled log ratio of its share in the trusted texts to that in all.

    ``texts`` has ``doc_id, text, language``, ``ids`` the doc_id of trusted ones.  Counts cover all texts of the
    languages that have trusted ones, which are the second result; each task
    sends one row a bucket at most.
    """
    # Each partition's trusted ids fit in memory, so the texts need no sorting.
    ids = ids.select("doc_id").distinct().withColumn("trusted", F.lit(True)).hint("shuffle_hash")
    marked = lambda rows: rows.join(ids, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    sizes = (marked(texts.select("doc_id", "language", F.octet_length("text").alias("size"))).groupBy("language")
             .agg(F.sum("size").alias("n"), F.sum(F.when(F.col("trusted"), F.col("size"))).alias("n_trusted"))
             .where("n_trusted > 0").toPandas().set_index("language"))
    weights = np.zeros(64, np.int64)
    share = sizes / sizes.sum()
    weights[sizes.index] = np.rint(SCALE * share["n"] / share["n_trusted"]).clip(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            factor = weights[batch.column(1).to_numpy()] * batch.column(2).to_numpy(zero_copy_only=False)
            judged = weights[batch.column(1).to_numpy()] > 0
            for rows, data, at in texts_of(batch.column(0)):
                bucket, within = ngrams(data, at)
                length = np.diff(at)
                counts[0] += np.bincount(bucket[within & np.repeat(judged[rows], length)], minlength=counts.shape[1])
                for f in np.unique(factor[rows]):
                    counts[1] += f * np.bincount(bucket[within & np.repeat(factor[rows] == f, length)], minlength=counts.shape[1])
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (seen, *counts[:, seen])], ["bucket", "n", "n_trusted"])

    exact = "decimal(38,0)"
    sums = (marked(texts).select("text", "language", "trusted").mapInArrow(run, "bucket long, n long, n_trusted long")
            .groupBy("bucket").agg(F.sum(F.col("n").cast(exact)).alias("n"), F.sum(F.col("n_trusted").cast(exact)).alias("n_trusted")).toPandas())
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, sums["bucket"].to_numpy(np.int64)] = sums[["n_trusted", "n"]].to_numpy(float).T
    counts = counts / [[SCALE], [1]] + 1
    share = np.log(counts / counts.sum(1, keepdims=True))
    return np.rint((share[0] - share[1]) * SCALE).astype(np.int64), [int(i) for i in sizes.index]


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = -0.15, least_words: int = 20,
                  most_repeated: int = 30) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of every row of ``docs``.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines equal to an earlier one and
    ``n_repeat_words`` the words in runs of eight that occur twice in the text.
    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of repeated words.  The others are kept if
    their score, the mean log ratio an n-gram, is ``least_score`` or more.

    ``docs`` has ``doc_id, text, lang``; ``trusted`` the doc_ids of trusted
    documents.  In a language without any, scores are zero and the counts decide
    alone.  Null texts count as empty; repeated rows are judged alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _language().alias("language"))
    ratios, languages = log_ratios(texts, trusted)
    names = [*COUNTS, "n_ngrams", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(names)), np.int64)
            judged = np.isin(batch.column(2).to_numpy(), languages)
            for rows, data, at in texts_of(batch.column(1)):
                bucket, within = ngrams(data, at)
                found[rows, :-2] = count_text(data, at)
                within &= np.repeat(judged[rows], np.diff(at))
                for i, values in ((-2, within), (-1, ratios[bucket] * within)):
                    found[rows, i] = np.diff(np.r_[0, np.cumsum(values)][at])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in found.T)], ["doc_id", *names])

    counts = texts.mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *names]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    score = F.when(F.col("n_ngrams") > 0, F.col("total") / (F.col("n_ngrams") * SCALE)).otherwise(F.lit(0.0))
    return (counts.select("doc_id", *COUNTS, failed.alias("base_failed"), score.alias("score"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, those labelled as good being the trusted ones."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return judge_quality(read_table(spark, folder, "documents"), trusted)
