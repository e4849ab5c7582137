"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equally many words.  Slot ``i`` of the mix takes its source from the ``i``-th
van der Corput point read off the cumulative target weights, so any stretch of
the mix holds the sources in nearly their target shares.  The ``r``-th slot of a
source holds its ``r``-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.tables import DOCUMENT_COLUMNS, read_table
from meteolake.operators.prefix import running_total
from meteolake.session import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
_SLOTS_PER_CHUNK = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """One row per source: ``source, source_no, source_size, target``.

    Sources in code point order, null last, take ``weights`` in turn.  Targets
    sum to ``share`` of all sizes and are proportional to the weights, but stop
    at ``most_repeats`` times the source's size; what that leaves goes to the
    other sources by weight.  The windows run over this table of sources only.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", F.element_at(w, (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(most_repeats)))
    # Sources reach their limit in order of limit per weight.  The common
    # factor is the largest one at which the next source stays within its limit.
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, after = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    factor = ((F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              / F.sum("weight").over(after))
    fits = F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.col("factor"))
    return (sources.withColumn("factor", factor).withColumn("factor", F.max(fits).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("factor") * F.col("weight")), F.col("limit")))
            .select("source", "source_no", "source_size", "target"))


def _schedule(spark: SparkSession, sources: DataFrame, cells: int = 1024) -> DataFrame:
    """``source_no, block, slot``: which source each slot takes, and its rank among that source's slots."""
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    bits = F.bin("slot")
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits)) * total
    slots = spark.range(total).withColumnRenamed("id", "slot").withColumn("point", point)
    cell = lambda c: F.least(F.floor(c * (cells / max(total, 1))), F.lit(cells))
    upto = F.sum("blocks").over(Window.orderBy("source_no"))
    bounds = (sources.select("source_no", upto.alias("high"), (upto - F.col("blocks")).alias("low"))
              .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))))
    chosen = (slots.withColumn("cell", cell(F.col("point"))).join(bounds, "cell")
              .where("point >= low and point < high").select("source_no", "slot"))
    return (running_total(chosen, "source_no", F.floor(F.col("slot") / _SLOTS_PER_CHUNK), ["slot"], F.lit(1), "block")
            .select("source_no", "block", "slot"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2,
                block_words: int = 1024, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws on.

    The mix has a row per piece of a document in a block: ``slot`` (its place
    in the mix), ``source_no, block, start`` (the document's place in its
    source), ``round`` (how often it was taken before), ``first_word`` and
    ``words``.  The documents have ``doc_id, digest,
    source, size, source_no, source_size, target, start``.  A source's last
    block is cut so that its words sum to its target.  Blocks that the schedule
    has no slot for follow at its end.  Null texts and texts without words have
    size 0 and are never taken; repeated rows are separate documents; documents
    with a null source form a source of their own.
    """
    spark = docs.sparkSession
    sizes = checkpoint(docs.select(F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("digest"),
                                   word_count(F.col("text")).alias("size")))
    sources = checkpoint(source_targets(sizes, weights, share, most_repeats)
                         .withColumn("words", F.round("target").cast("long"))
                         .withColumn("blocks", F.ceil(F.col("words") / block_words)))
    keyed = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "digest")))
    placed = checkpoint(running_total(keyed, "source_no", F.shiftright("shuffled", 52), ["shuffled", "doc_id", "size"],
                                      F.col("size"), "start"))
    size, whole = F.col("size"), F.col("source_size")
    pieces = (placed.where((size > 0) & (F.col("words") > 0))
              .withColumn("round", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("words") / whole) - 1).cast("int"))))
              .withColumn("from", F.col("start") + F.col("round") * whole)
              .withColumn("to", F.least(F.col("from") + size, F.col("words"))).where("from < to")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block_words),
                                                        F.floor((F.col("to") - 1) / block_words))))
              .withColumn("at", F.greatest("from", F.col("block") * block_words))
              .select("source_no", "block", "start", "round", (F.col("at") - F.col("from")).alias("first_word"),
                      (F.least("to", (F.col("block") + 1) * block_words) - F.col("at")).alias("words")))
    slots = _schedule(spark, sources)
    late = F.lit(1 << 60) + F.col("block")
    mix = pieces.join(slots, ["source_no", "block"], "left").withColumn("slot", F.coalesce("slot", late))
    return mix, placed


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Every document of :func:`mix_sources` with ``taken``, the words the mix takes of it, and ``slots``.

    ``slots`` are the places in the mix where each taking of the document
    begins, in order; null if it isn't taken.
    """
    mix, placed = mix_sources(docs, **options)
    taken = (mix.groupBy("source_no", "start", "round").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
             .groupBy("source_no", "start").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))
             .withColumn("_some", F.lit(True)))
    return (placed.withColumn("_some", F.col("size") > 0).join(taken, ["source_no", "start", "_some"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0))))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order in which the mix takes them, with the columns of ``documents``.

    Any stretch holds the sources near their target shares.  A document taken
    twice comes twice.  The one document of a source where its target ends keeps
    only the words taken.  Rows that agree in doc_id and text share what is taken
    of them evenly.  Null and empty texts are never taken.
    """
    share = F.floor(F.sum("taken") / F.count("*"))
    takes = (words_taken(docs, **options).groupBy("doc_id", "digest")
             .agg(F.first("size").alias("_size"), share.alias("_taken"), F.max("slots").alias("_slots"))
             .where("_taken > 0").withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}))
    left = F.col("_taken") - F.col("_round") * F.col("_size")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    cut = F.array_join(F.slice(words, 1, F.greatest(left, F.lit(1)).cast("int")), " ")
    rows = (docs.select(*DOCUMENT_COLUMNS).join(takes, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest")))
            .withColumn("_round", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_taken") / F.col("_size")) - 1).cast("int"))))
            .withColumn("text", F.when(left >= F.col("_size"), F.col("text")).otherwise(cut)))
    slot = F.coalesce(F.get("_slots", F.col("_round")), F.element_at("_slots", -1))
    return rows.withColumn("n_chars", F.length("text").cast("long")).orderBy(slot, "doc_id").select(*DOCUMENT_COLUMNS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed at weights 5, 2, 1 in turn to 150% of their words, with the words taken of each and its first slot."""
    return words_taken(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken",
                                                                          F.get("slots", F.lit(0)).alias("first_slot"))
