"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within ``r`` bits have a common variant within ``r/2`` bits of
each, so emitting every fingerprint's ball of half the radius and grouping by
variant meets every pair in the middle.

The full ball of a 64-bit fingerprint at radius 2 has 2,081 variants.  Most
fingerprints have no neighbour, so they first meet in masked views: the bits
are cut into three blocks, and of 4 differing bits at least 2 fall into one
block.  With that block masked out at most 2 differences remain, and a ball of
radius 1 over the other bits (43 or 44 variants) meets the pair.  Only where a
view gathers a crowd (``crowd`` fingerprints or more around one variant) do its
members emit their full balls: such a bucket holds no more than 2,081 distinct
fingerprints, all of them within the radius of each other, so linking each to
the smallest one keeps every connection without emitting pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.tables import read_table
from meteolake.operators.components import connected_components
from meteolake.session import checkpoint

BITS = 64
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words are runs of anything but space, tab and line
    breaks.  A text shorter than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _ROWS_AT_ONCE):
        parts = map(joined.__getitem__, map(slice, starts[at:at + _ROWS_AT_ONCE], ends[at:at + _ROWS_AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) of every document's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _ball(bits: list[int], radius: int) -> list[int]:
    """XOR masks of all variants that flip at most ``radius`` of ``bits``."""
    return [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(bits, r)]


def _views(max_distance: int, blocks: int) -> list[tuple[int, int, int]]:
    """(view, bits kept, flipped bits) of every variant of the masked views.

    Masking the block with most differences leaves ``max_distance`` less its
    share, rounded up; each side covers half of what is left.
    """
    radius = (max_distance - -(-max_distance // blocks) + 1) // 2
    out = []
    for view in range(blocks):
        kept = [b for b in range(BITS) if b * blocks // BITS != view]
        out += [(view, _signed(sum(1 << b for b in kept)), _signed(m)) for m in _ball(kept, radius)]
    return out


def link_fingerprints(prints: DataFrame, max_distance: int = 4, blocks: int = 3, crowd: int = 32) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint``.  Every link is within
    the distance, and whoever is within it is connected through links.
    """
    fp = F.col("fingerprint")
    views = F.array(*[F.struct(F.lit(v).cast("byte").alias("view"), F.lit(k).cast("long").alias("keep"),
                               F.lit(m).cast("long").alias("flip")) for v, k, m in _views(max_distance, blocks)])
    # Each row becomes many, so few rows are spread over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (prints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(views).alias("v"))
                .select("fingerprint", F.col("v.view").alias("view"),
                        fp.bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant")))
    # A variant met by one fingerprint only is the normal case and ends here.
    bucket = Window.partitionBy("view", "variant")
    met = checkpoint(variants.withColumn("n", F.count("*").over(bucket)).where("n > 1"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    few = met.where(F.col("n") < crowd).select("view", "variant", F.col("fingerprint").alias("src"))
    few = few.join(few.withColumnRenamed("src", "dst"), ["view", "variant"]).where("src < dst").select("src", "dst")
    whole = F.array(*[F.lit(_signed(m)).cast("long") for m in _ball(list(range(BITS)), (max_distance + 1) // 2)])
    crowded = met.where(F.col("n") >= crowd).select("fingerprint").distinct()
    balls = (crowded.select("fingerprint", F.explode(whole).alias("flip"))
             .groupBy(fp.bitwiseXOR(F.col("flip")).alias("variant")).agg(F.collect_set("fingerprint").alias("all"))
             .where(F.size("all") > 1)
             .select(F.array_min("all").alias("src"), F.explode("all").alias("dst")).where("src < dst"))
    return few.unionByName(balls).distinct().where(near)


def group_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id reachable,
    the document's own included.  Null and empty texts have fingerprint zero
    and link like any other; rows with a null doc_id are grouped but never
    name a group; an empty table gives an empty result.
    """
    prints = checkpoint(fingerprints(docs, shingle_words))
    firsts = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(firsts.select("fingerprint"), max_distance))
    rooted = (firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = checkpoint(rooted.join(named, "component").select("fingerprint", "component_id"))
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = group_near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
