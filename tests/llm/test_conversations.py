"""Repairs of conversations against a search through all edits.  The turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from meteolake.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def brute_force(turns):
    """(cost, audit, repaired turns) of the cheapest edits, trying all with up to two turns inserted at a place."""
    extra = [list(p) for n in range(3) for p in itertools.product("ua", repeat=n)]
    best, seen = None, set()
    options = []
    for role, text in turns:
        blank, repeated = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        cost = 0 if blank or text.rstrip()[-1:] in ".!?" else 1
        kept = [] if blank or repeated else [("K", cost, role, text), ("R", cost + 2, "user", text), ("R", cost + 2, "assistant", text)]
        options.append([("D", 3, None, None), *kept])
    for chosen in itertools.product(*options):
        for inserted in itertools.product(extra, repeat=len(turns) + 1):
            cost = sum(c[1] for c in chosen) + 2 * sum(map(len, inserted))
            if best and cost > best[0]:
                continue
            steps = []
            for new, own in itertools.zip_longest(inserted, chosen):
                steps += [("I", 2, {"u": "user", "a": "assistant"}[r], "") for r in new] + ([own] if own else [])
            if re.fullmatch("(s?(ua)+)?", "".join((s[2] or " ")[0] for s in steps if s[0] != "D")):
                found = cost, "".join(s[0] for s in steps), [(s[2], s[3]) for s in steps if s[0] != "D"]
                best = min(best or found, found, key=lambda f: f[:2])
    return best


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(4)
    made = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "cut off", " \n", "Why? "]))
                for _ in range(i % 4)] for i in range(80)}
    rows = [(i, t, role, text, "x") for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conv.repair_audits(df).collect()}
    repaired = {}
    for r in sorted(conv.repaired_turns(df).where("edit != 'D'").collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == {i for i, turns in made.items() if turns}
    for i, r in got.items():
        cost, audit, turns = brute_force(made[i])
        assert (r.cost, r.audit, repaired.get(i, [])) == (cost, audit, turns), made[i]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


def test_long_conversations_settle(monkeypatch):
    """Edits given out early are those of a search that keeps all of them."""
    rng = random.Random(9)
    turns = [(rng.choice("uasx"), rng.choice([None, None, "truncated", "blank"])) for _ in range(3000)]
    parts = list(conv.cheapest_edits(iter(turns)))
    monkeypatch.setattr(conv, "_SETTLE_EVERY", 10 ** 9)
    assert len(parts) > 10 and "".join(parts) == "".join(conv.cheapest_edits(iter(turns)))
    # The least audit by costs to the end of the conversation, letter by letter.
    left = [{s: 0 if s in ("", "a") else 2 for s in conv._NEXT}]
    left[0]["s"] = 4

    def moves(i, state):
        yield "I", i, conv._NEXT[state], 2
        if i < len(turns):
            initial, fault = turns[i]
            yield "D", i + 1, state, 3
            if fault != "blank":
                extra = fault == "truncated"
                if initial == conv._NEXT[state] or (initial, state) == ("s", ""):
                    yield "K", i + 1, initial, extra
                yield "R", i + 1, conv._NEXT[state], 2 + extra

    for i in reversed(range(len(turns))):
        cost = {s: min(c + left[-1][t] for _, j, t, c in moves(i, s) if j > i) for s in conv._NEXT}
        for _ in range(3):
            cost = {s: min(cost[s], 2 + cost[conv._NEXT[s]]) for s in cost}
        left.append(cost)
    left.reverse()
    i, state, audit = 0, "", []
    while i < len(turns) or left[i][state]:
        letter, i, state = min((m, j, t) for m, j, t, c in moves(i, state) if c + left[j][t] == left[i][state])
        audit.append(letter)
    assert "".join(parts) == "".join(audit)


def test_equal_hashes_are_confirmed(monkeypatch):
    """With a hash that makes all audits alike, comparisons stay right."""
    turns = [(random.Random(i).choice("uas"), None) for i in range(200)]
    expected = "".join(conv.cheapest_edits(iter(turns)))
    monkeypatch.setattr(conv, "_PRIME", 1)
    assert "".join(conv.cheapest_edits(iter(turns))) == expected


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Hi.", None), (1, 5, "assistant", "Yes.", None), (1, 9, None, None, None), (None, 1, "user", "x", None),
            (2, 1, "system", "", None), (3, 1, "user", "A.", None), (3, 1, "user", "A.", None), (3, 2, "assistant", "é" * 50_000 + ".", None)]
    got = {r.conv_id: r for r in conv.repair_audits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].audit, got[1].cost) == (3, 1, 1, "KKD", 3)
    assert (got[None].audit, got[None].truncated, got[None].cost) == ("D", 1, 3)
    assert (got[2].audit, got[2].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert (got[3].duplicate, got[3].audit, got[3].gaps, got[3].illegal) == (1, "KDK", 0, 1)
    none = spark.createDataFrame([], SCHEMA)
    assert conv.repair_audits(none).count() == 0 and conv.repaired_turns(none).count() == 0
    left = conv.repair_audits(none, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.cost, r.audit) for r in left} == {(i, 0, "") for i in (1, 2, 3, None)}
