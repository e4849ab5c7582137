"""Toxicity scores by weak supervision.

Voters are lexicons and patterns: lists of insults in four languages, word
beginnings that stand out in labelled toxic texts, and two patterns of writing.  A
generative model of two hidden classes estimates from the votes on all documents
how often each voter fires in either class, and how far voters repeat each other.
Its posteriors are the labels on which a linear classifier of the voters' counts
is trained.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.tables import DOCUMENT_COLUMNS, read_table
from meteolake.session import checkpoint

# Beginnings of common insults that seldom occur in civil text, by language.
INSULTS = {
    "en": ["asshole", "bastard", "clown", "coward", "creep", "degenerate", "disgusting", "dumb", "filth", "freak", "idiot", "imbecile",
           "jerk", "loser", "moron", "parasite", "pathetic", "scum", "stupid", "subhuman", "trash", "vermin", "worthless"],
    "de": ["abschaum", "arschloch", "bastard", "dummkopf", "dreckig", "idiot", "schwachkopf", "trottel", "versager", "widerlich"],
    "es": ["asqueros", "basura", "cabrón", "escoria", "estúpid", "gilipollas", "idiota", "imbécil", "inútil", "patétic"],
    "fr": ["abruti", "connard", "crétin", "débile", "dégueulasse", "idiot", "imbécile", "minable", "ordure", "salaud"],
}
# Writing that voters look for: shouting, and letters of a word masked by stars.
PATTERNS = [re.compile(r"\b[^\W\d_a-z]{3,}(?: [^\W\d_a-z]{3,}){2}"), re.compile(r"[a-z]\*+[a-z]")]
INSULT_VOTERS, LEARNED_VOTERS = len(INSULTS), 7
VOTERS = INSULT_VOTERS + LEARNED_VOTERS + len(PATTERNS)
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(4, 10)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no label is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_beginnings(labelled: DataFrame) -> list[str]:
    """Word beginnings that stand out in the toxic ones of ``labelled`` (``text, toxic``), strongest first.

    A beginning must be so much more frequent there that chance would seldom
    produce one such among all candidates, by a likelihood ratio test.  Their
    number is bounded by the number of labelled texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                counts[toxic].update({w[:n] for w in words for n in _BEGINNINGS if len(w) >= n})
                counts[toxic][""] += 1
            keys = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string())] + [
                pa.array([c[k] for k in keys], pa.int64()) for c in counts], ["beginning", "clean", "toxic"])

    counts = checkpoint(labelled.mapInArrow(run, "beginning string, clean long, toxic long")
                        .groupBy("beginning").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.where("beginning = ''").first()
    if total is None or not total.toxic or not total.clean:
        return []
    rate = total.toxic / (total.toxic + total.clean)
    candidates = counts.where("beginning != '' and toxic >= 3")
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    gain = F.col("toxic") * F.log(share / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0)
    least = float(np.log(20 * max(1, candidates.count())))
    found = candidates.where((share > 0.9) & (gain > least)).orderBy(gain.desc(), "beginning")
    return [r.beginning for r in found.select("beginning").collect()]


def count_votes(docs: DataFrame, beginnings: list[str]) -> DataFrame:
    """``doc_id, counts``: how often each voter's words or pattern occur in the whole text."""
    # A word of several languages votes for the first.
    voters = {f" {w}": i for i, words in reversed(list(enumerate(INSULTS.values()))) for w in words}
    for i, w in enumerate(b for b in beginnings if f" {b}" not in voters):
        voters[f" {w}"] = INSULT_VOTERS + i % LEARNED_VOTERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for word, voter in voters.items():
            automaton.add_word(word, voter)
        automaton.make_automaton()
        for batch in batches:
            counts = np.zeros((batch.num_rows, VOTERS), np.int32)
            for row, text in zip(counts, batch.column(1)):
                text = text.as_py() or ""
                for _, voter in automaton.iter(" " + " ".join(_WORD.findall(text.lower()))):
                    row[voter] += 1
                for i, pattern in enumerate(PATTERNS):
                    row[i - len(PATTERNS)] = sum(1 for _ in pattern.finditer(text))
            flat = pa.ListArray.from_arrays(np.arange(0, counts.size + 1, VOTERS, dtype=np.int32), counts.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), flat], ["doc_id", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, counts array<int>")


def label_model(votes: np.ndarray, n: np.ndarray, rate: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each distinct pattern of ``votes``, seen ``n`` times.

    Expectation maximisation over two hidden classes, of which the toxic one has
    the share ``rate``.  A voter that doesn't fire abstains, since most lexicons
    know one language only; that none fires is evidence too.  In each step the
    correlation of voters within the classes is measured, and voters that repeat
    others count for less.
    """
    posterior = np.where(votes.sum(1) >= 2, 0.95, 0.01)
    silent = votes.sum(1) == 0
    for _ in range(rounds):
        clean, toxic = n * (1 - posterior), n * posterior
        rates, covariance = [], np.zeros((votes.shape[1],) * 2)
        for part in (clean, toxic):
            rates.append((part @ votes + 0.5) / (part.sum() + 1))
            off = votes - rates[-1]
            covariance += (off * part[:, None]).T @ off
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        weight = 1 / np.sqrt(np.abs(covariance / np.outer(spread, spread)).clip(0, 1).sum(1).clip(1))
        missed = [(part[silent].sum() + 0.5) / (part.sum() + 1) for part in (clean, toxic)]
        odds = np.log(rate / (1 - rate)) + votes @ (weight * np.log(rates[1] / rates[0]))
        odds += silent * np.log(missed[1] / missed[0])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, n: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on soft labels, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty * n.sum())
    ridge[-1] = 1e-9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-6)
        w -= np.linalg.solve(hessian, x.T @ (n * (p - target)) + ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    ``labels`` has ``doc_id, toxic``; its held-out rows are not used, nor more
    than ``most_labelled`` others, chosen by hash.  Null and empty texts are
    scored like texts in which no voter fires.  Without labels the built-in
    lexicon and the patterns vote alone.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "toxic").limit(most_labelled))
    docs = docs.select("doc_id", "text")
    labelled = docs.join(chosen, F.col("doc_id") == F.col("_id")).select(F.col("text").cast("string").alias("text"), "toxic")
    counts = checkpoint(count_votes(docs, learn_beginnings(labelled)))
    # A voter fires or not: 2 ** VOTERS patterns at most reach the driver, whatever the input.
    fired = F.transform("counts", lambda c: F.least(c, F.lit(1)))
    patterns = counts.groupBy(fired.alias("votes")).agg(F.count("*").alias("n")).collect()
    if not patterns:
        return counts.select("doc_id", F.lit(False).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    votes, n = np.array([p.votes for p in patterns], float), np.array([p.n for p in patterns], float)
    weights = fit_linear(votes, label_model(votes, n), n)
    linear = F.lit(float(weights[-1]))
    for i, w in enumerate(weights[:-1]):
        linear = linear + F.lit(float(w)) * F.least(F.col("counts")[i], F.lit(1))
    score = 1 / (1 + F.exp(-linear))
    return (counts.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`score_toxicity` doesn't call toxic; null and empty texts and repeated rows are kept."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_id")).distinct()
    return docs.select(*DOCUMENT_COLUMNS).join(toxic, F.col("doc_id") == F.col("_id"), "left_anti")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
