"""Corpus operators on small made-up tables, against brute force where there is one."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import (embedding_duplicates, main_text, mixing, neighbours, packing, passages, simhash, token_counts,
                           toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = [a + b + c for a in ("ba", "no", "ri", "tu") for b in ("lo", "me", "sa", "ki") for c in ("n", "r", "st", "")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls, blanks and one very long line; ``score`` is an extra column."""
    base = prose(1, 400)
    texts = [base, base, base + " more", None, "", "   \n\n", "one", prose(2, 30_000), "é ß 漢字\n\x00 x a\x1cb \x1d c\x1e\x1f"]
    texts += [prose(i, 60) + "\n" + prose(99, 60) for i in range(10, 40)]
    rows = [(i, t, "en" if i % 3 else None, ("a", "b", None)[i % 3], None if t is None else len(t), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_simhash_groups_equal_brute_force(docs):
    got = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    prints = {r.doc_id: simhash.fingerprint(r.text, 4) for r in docs.collect()}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if bin((prints[i] ^ prints[j]) & (2 ** 64 - 1)).count("1") <= 4) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == group


def test_crowded_fingerprints_stay_connected(spark):
    rng = random.Random(5)  # fingerprints around one centre, more than are paired directly
    values = sorted({sum(1 << b for b in rng.sample(range(20), 2)) for _ in range(150)})
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowd=8).collect()
    group = {v: v for v in values}
    for _ in range(10):
        for r in found:
            group[r.src] = group[r.dst] = min(group[r.src], group[r.dst])
    assert set(group.values()) == {values[0]}


def test_mix_meets_targets(docs):
    got = mixing.words_taken(docs).collect()
    assert len(got) == docs.count() and all(r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), abs=2)
    assert mixing.mixed_documents(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == pytest.approx(
        sum(r.taken for r in got), abs=5)


def test_any_stretch_of_the_mix_holds_the_target_shares(spark):
    rows = [(i, prose(i, 100), None, "abc"[i % 3], 0, None) for i in range(600)]
    mixed = [r.source for r in mixing.mixed_documents(spark.createDataFrame(rows, DOCS), block_words=100).collect()]
    whole = {s: mixed.count(s) / len(mixed) for s in "abc"}
    assert whole["a"] > 2 * whole["c"]
    for at in range(0, len(mixed) - 100, 100):
        assert all(abs(mixed[at:at + 100].count(s) / 100 - whole[s]) < 0.08 for s in "abc"), at


def test_insults_count_next_to_punctuation(spark):
    # Short made-up insults.
    texts = ['"idiot"', "(idiot)", "a\tidiot!", "Versager", "un crétin", "video"]
    found = toxicity.count_votes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), []).collect()
    assert [sum(r.counts) for r in sorted(found)] == [1, 1, 1, 1, 1, 0]


def test_packing_keeps_every_token(docs):
    got = packing.pack_documents(docs).collect()
    encoder = packing.WordEncoder(packing.default_vocabulary())
    for d in docs.collect():
        ids = (b"" if d.text is None else b"".join(
            i.to_bytes(4, "little") for i in encoder.tokenizer.encode(d.text, add_special_tokens=False).ids)) + bytes(4)
        own = sorted((r for r in got if r.doc_id == d.doc_id), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[a:a + 8192]) for a in range(0, len(ids), 8192)]
    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and len(sequences) <= -(-sum(sequences.values()) // 2048) + 1


def test_words_with_marks_are_encoded_as_by_the_tokenizer():
    encoder = packing.WordEncoder(packing.default_vocabulary())
    for text in ("GELDİ. İYİ, İ. İstanbul.", "ǅ. ŉ, ẞ. É, é.", "क़. ड़, й. й,"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_long_passages_grow_until_their_bytes_differ(spark, monkeypatch):
    monkeypatch.setattr(passages, "_REACH", 8)
    shared = prose(44, 60) + " é漢字 " + prose(45, 60)
    rows = [(i, f"{prose(600 + i, 30)} #{i} {shared} #{i} {prose(700 + i, 30)}") for i in range(3)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {i: t.encode() for i, t in rows}
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.end].decode()) for r in found) == [(i, f" {shared} #") for i in (1, 2)]


def test_repeated_passages(docs):
    found = passages.find_repeated_passages(docs).collect()
    assert {r.doc_id for r in found} >= {1, 2, *range(10, 39)} and not {r.doc_id for r in found} & {0, 3, 4, 5, 6, 7}


def test_short_and_periodic_passages_are_found_whole(spark):
    rng = random.Random(8)
    planted = [prose(i, 51) for i in range(500, 540)] + [" ".join([*rng.sample(WORDS, 1 + i % 3)] * 40) for i in range(40)]
    rows = [(2 * i + k, f"{prose(2000 + 2 * i + k, 40)} # {t} # {prose(4000 + 2 * i + k, 40)}") for i, t in enumerate(planted) for k in (0, 1)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    missing = {}
    for i, t in enumerate(planted):
        start = texts[2 * i + 1].index(f"# {t} #")
        end = start + len(t) + 4
        missing[i] = len(t) + 4 - max([min(r.end, end) - max(r.start, start) for r in found if r.doc_id == 2 * i + 1], default=0)
    # The first place of a period can be a few periods off.
    assert all(n <= (0 if i < 40 else 60) for i, n in missing.items()), {i: n for i, n in missing.items() if n}


def test_section_tokens_add_up(docs):
    encoding, _ = token_counts._encoding(token_counts.default_ranks())
    got = token_counts.section_tokens(docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("length").alias("k")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: (r.n, r.k) for r in got} == {i: (len(encoding.encode_ordinary(t)), len(t)) for i, t in texts.items()}


def test_toxicity_learns_words_of_labelled_texts(spark):
    # Insults here are invented; every third text holds some.
    rows = [(i, prose(i, 50) + (" zorkel zorkig zorkan vrumpo vrumpa " if i % 3 == 0 else " "), i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [i for i, _, _ in rows if got[i].held_out]
    assert len(got) == 302 and held and all(got[i].predicted == (i % 3 == 0) for i in held) and not got[900].predicted


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    x[200:] = x[:100] + 0.1 * rng.normal(size=(100, 8))
    x[50] = x[0]
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in embedding_duplicates.link_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == (linked.sum(1) - 1).tolist()
    group = np.arange(300)
    for _ in range(300):
        group = np.where(linked, group, 999).min(1)
    assert [got[i].component_id for i in range(300)] == group.tolist() and got[901].kept and got[900].n_links == 0
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 300, 20) for i in np.argsort(-scores[q], kind="stable")[:5]}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_neighbours_are_found_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    monkeypatch.setattr(neighbours, "PART", 700)
    x = np.random.default_rng(6).normal(size=(3000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5, degree=5, beam=10).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 3000, 20) for i in np.argsort(-scores[q], kind="stable")[:5]}
    assert len(found) == 750 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_duplicates_across_many_small_nodes(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1200, 6))
    x[300:700] = x[:20].repeat(20, 0) + 0.15 * rng.normal(size=(400, 6))
    x[700:900] = x[0]
    x[1190:], ids = x[:10], [i % 1190 for i in range(1200)]  # ten rows occur twice
    table = spark.createDataFrame([(i, [float(a) for a in v]) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    got = embedding_duplicates.link_vectors(table, most_sampled=400, block=50).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.array(ids)
    for _ in range(40):
        group = np.where(linked, group, 9999).min(1)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(zip(ids, (linked.sum(1) - 1).tolist(), group.tolist()))
    tree = embedding_duplicates.grow_tree(unit[:700], 20, 0.3)
    inside = embedding_duplicates.near_cells(*tree[:2], np.full(len(tree[0]), 0.05), 0.3)
    assert (tree[1] >= 0).any() and (inside == (embedding_duplicates._distances(tree[0], tree[0]) - 0.1 <= 0.3 + 1e-6)).all()


def test_vectors_are_sent_to_few_blocks_in_small_pieces(spark, monkeypatch):
    assert all(-(-n // embedding_duplicates.block_size(n)) <= 24 for n in (10, 50_000, 300_000, 700_000))
    monkeypatch.setattr(embedding_duplicates, "_SENT", 7)
    monkeypatch.setattr(embedding_duplicates, "_COMPARED", 60)
    x = np.random.default_rng(8).normal(size=(200, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(200)
    for _ in range(200):
        group = np.where(linked, group, 999).min(1)
    got = sorted(embedding_duplicates.link_vectors(table, most_sampled=50, block=30).collect())
    assert [(r.n_links, r.component_id) for r in got] == list(zip((linked.sum(1) - 1).tolist(), group.tolist()))


def test_main_text_of_pages(spark):
    pages = [(1, "u", "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<p>four</article><footer>end</footer>"),
             (2, None, None), (3, "", ""), (4, "x", "<div class='ad'>Buy</div><main><p>Text <a href=x>link</a>.</p>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B Onetwo three four", 2: "", 3: "", 4: "Text link."}
