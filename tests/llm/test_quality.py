"""Quality rules against plain counting, and their verdicts on made-up noise."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from meteolake.llm import quality
from meteolake.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, trusted string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a\0", "a\0\na", "é ß x \x1c y", "x\ny\nx\n x\nx ", "\r\n".join("ab" * 5), "😀 <b>|#", "w " * 40, "wxyz" * 50]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(200))) for _ in range(300)]
    return texts + [" ".join(rng.choice(["ab", "ä", "c"]) for _ in range(rng.randrange(400))) for _ in range(60)]


def test_counts_equal_plain_counting(spark, monkeypatch):
    texts = odd_texts() + ["long text and\n" * 5000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(1, "", "", "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    rows = quality.judge_quality(docs, none).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        expected = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in quality.COUNTS) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0]) and r.kept != r.base_failed and r.score == 0


def test_scores_are_mean_log_ratios(spark):
    texts = ["abcd abcd", "abcdabcd", "a", None, "wxyz"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(5, "foreign", "xx", None)], SCHEMA)
    scores = {r.doc_id: r.score for r in quality.judge_quality(docs, docs.where("doc_id in (0, 2, 3)")).collect()}
    assert scores.pop(5) == 0  # its language has no trusted text
    grams = [[(t or "")[i:i + quality.NGRAM] for i in range(len(t or "") - quality.NGRAM + 1)] for t in texts]
    buckets = 1 << quality.BUCKET_BITS
    trusted, whole = Counter(grams[0]), Counter(g for t in grams for g in t)
    ratio = lambda g: (math.log((trusted[g] + 1) / (trusted.total() + buckets)) - math.log((whole[g] + 1) / (whole.total() + buckets)))
    for i, g in enumerate(grams):
        assert abs(scores[i] - (sum(map(ratio, g)) / len(g) if g else 0)) < 1e-4


def test_noise_goes_and_prose_stays(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = read_table(spark, folder, "labels").where("quality is not null")
    docs = read_table(spark, folder, "documents")
    # Half of the labels choose the trusted texts, the other half judge the result.
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2
    judged = quality.judge_quality(docs, labels.where((half == 0) & (F.col("quality") == 1)))
    rows = judged.join(labels.where(half == 1), "doc_id").where("n_words >= 20").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) > 50 and sum(bad) <= 0.1 * len(bad) and bad


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.judge_quality(none, none).count() == 0
