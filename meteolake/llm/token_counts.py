"""Token counts of the parts of a document, from one encoding of the whole.

Encoding parts by themselves counts other tokens than a model sees.  Here a
document is encoded once, each token gets its span of characters, and spans are
joined to the sections' intervals.  A token that crosses a boundary counts for
the section that holds its first character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(path: str):
    """The encoding of a rank file, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def attribute(text: str, encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each line in characters, and the number of tokens that begin in it.

    A section is a line with its line break.  Tokens are whole bytes, so their
    spans follow from their sizes; a token that begins inside a character counts
    with that character.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    tokens = np.array(encoding.encode_ordinary(text), np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes[tokens])[:-1])) if len(tokens) else tokens
    starts = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
    counts = np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(starts))
    characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
    return characters[starts], counts


def section_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, section, start, length, n_tokens`` of every line of every text.

    ``start`` and ``length`` count characters, the line break included.  A
    document's ``n_tokens`` add up to the tokens of its whole text.  Null and
    empty texts are one section without tokens.
    """
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                parts = []
                for doc_id, text in zip(batch.column(0)[at:at + 256].to_pylist(), batch.column(1)[at:at + 256].to_pylist()):
                    text = text or ""
                    starts, counts = attribute(text, encoding, sizes)
                    ids = pa.array([doc_id] * len(starts), pa.int64())
                    lengths = np.diff(starts, append=len(text))
                    parts.append(pa.RecordBatch.from_arrays(
                        [ids, *map(pa.array, (np.arange(len(starts)), starts, lengths, counts))],
                        ["doc_id", "section", "start", "length", "n_tokens"]))
                yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, section long, start long, length long, n_tokens long")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of all documents, each document encoded as a whole."""
    return section_tokens(read_table(spark, folder, "documents"))
