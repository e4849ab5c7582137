"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty or alternates user and assistant turns, ends with
an assistant turn and may open with a system turn.  Each turn is kept (``K``),
given the other role (``R``) or deleted (``D``), and empty turns may be inserted
(``I``).  The letters of the edits in order are the conversation's audit.  Of
several cheapest repairs the one with the least audit in ASCII order is taken.

The search goes through the turns once and keeps the best edits for each role
that may come last.  Edits are nodes linked to the edit before them, so all
candidates share their common past.  Every node knows its ancestors at distances
1, 2, 4... and a rolling hash of the audit up to it.  Two audits of equal cost
are compared at their first difference, which these find in few steps; equal
hashes are confirmed letter by letter.  Edits that all candidates share are
final: they are given out and forgotten, so long conversations pass through as
a stream.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"
# Which role may follow: a state is the initial of the last role, "" before the first.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_SETTLE_EVERY = 256
_ROWS_PER_BATCH = 4096

TURN_SCHEMA = "conv_id long, place long, edit string, fault string, turn long, role string, text string"
AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")


class Edit:
    """The last letter of an audit, linked to the letters before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.up = letter, []
        self.depth = self.hash = 0
        if before is not None:
            self.depth, self.hash = before.depth + 1, (before.hash * _BASE + ord(letter)) % _PRIME
            while before is not None:
                self.up.append(before)
                k = len(self.up) - 1
                before = before.up[k] if k < len(before.up) else None

    def at(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def _same(a: Edit, b: Edit) -> bool:
    """Whether two nodes of equal depth end the same audit."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the audit up to ``a`` comes before the one up to ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if _same(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and not _same(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


def _offer(best: dict, state: str, cost: int, before: Edit, letter: str) -> bool:
    old = best.get(state)
    if old and cost > old[0]:
        return False
    node = Edit(letter, before)
    if old and cost == old[0] and not precedes(node, old[1]):
        return False
    best[state] = cost, node
    return True


def _insert(best: dict) -> None:
    """Lets empty turns follow each state, as long as that makes some state cheaper."""
    while any([_offer(best, _NEXT[s], cost + INSERT_COST, node, "I") for s, (cost, node) in list(best.items())]):
        pass


def _settle(best: dict) -> str:
    """Cuts the letters that all candidates share off their start and returns them."""
    nodes = [node for _, node in best.values()]
    depth = min(n.depth for n in nodes)
    shared = {n.at(depth) for n in nodes}
    while len(shared) > 1:
        shared = {n.up[0] for n in shared}
    node = root = shared.pop()
    letters = []
    while node.depth:
        letters.append(node.letter)
        node = node.up[0]
    copies = {root: Edit()}
    for state, (cost, node) in best.items():
        path = []
        while node not in copies:
            path.append(node)
            node = node.up[0]
        for old in reversed(path):
            copies[old] = Edit(old.letter, copies[old.up[0]])
        best[state] = cost, copies[path[0] if path else node]
    return "".join(reversed(letters))


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """The audit of turns given as (initial of the role, fault), in parts as they become final."""
    best = {"": (0, Edit())}
    for i, (initial, fault) in enumerate(turns, 1):
        _insert(best)
        after: dict = {}
        for state, (cost, node) in best.items():
            _offer(after, state, cost + DELETE_COST, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault else 0
            if initial == _NEXT[state] or (initial == "s" and state == ""):
                _offer(after, initial, cost, node, "K")
            _offer(after, _NEXT[state], cost + RETYPE_COST, node, "R")
        best = after
        if i % _SETTLE_EVERY == 0:
            yield _settle(best)
    _insert(best)
    final = min((best[s] for s in ("", "a") if s in best), key=itemgetter(0))
    if "" in best and "a" in best and best[""][0] == best["a"][0]:
        final = best[""] if precedes(best[""][1], best["a"][1]) else best["a"]
    yield _settle({"": final})


def _fault(text: str, repeated: bool) -> str | None:
    words = text.rstrip(BLANKS)
    if not words:
        return "blank"
    return "duplicate" if repeated else None if words[-1] in ".!?" else "truncated"


def repair(rows: Iterable[tuple[int | None, str, str, bool]]) -> Iterator[tuple]:
    """(edit, fault, turn, role before, role, text) of every edit, for rows of (turn, role, text, repeated) in order."""
    waiting: deque = deque()

    def seen():
        for turn, role, text, repeated in rows:
            fault = _fault(text, repeated)
            waiting.append((fault, turn, role, text))
            yield role[:1], fault

    state = ""
    for letters in cheapest_edits(seen()):
        for letter in letters:
            fault, turn, old, text = waiting.popleft() if letter != "I" else (None, None, None, "")
            role = old
            if letter in "IR":
                role = _ROLES[_NEXT[state]]
            if letter != "D":
                state = role[:1]
            yield letter, fault, turn, old, role, text


def audit(edits: Iterable[tuple]) -> dict:
    """The counts, the cost, the letters and the SHA-256 of the repaired turns of one conversation."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    letters, digest, last, low, high, turns, previous = [], hashlib.sha256(), None, None, None, 0, None
    first = True
    for letter, fault, turn, old, role, text in edits:
        letters.append(letter)
        if fault:
            counts[fault] += 1
        counts["cost"] += {"K": 0, "R": RETYPE_COST, "D": DELETE_COST, "I": INSERT_COST}[letter]
        counts["cost"] += TRUNCATED_COST if fault == "truncated" and letter != "D" else 0
        if old is not None:
            counts["illegal"] += last is not None and (last, old[:1]) not in _LEGAL
            last = old[:1]
            if turn is not None and turn != previous:  # turns come in ascending order
                low, high, turns, previous = turn if low is None else low, turn, turns + 1, turn
        if letter != "D":
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    return counts | {"gaps": high - low + 1 - turns if turns else 0, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def _ordered(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, repeated``, each conversation in order in one task."""
    rows = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (rows.withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edits) of one conversation after the other."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, repair(row[1:] for row in own)


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id, place`` (from 0), ``edit, fault, turn, role, text``.

    The repaired conversation is the rows whose edit isn't ``D``, in order of
    place.  ``conversations`` has ``conv_id, turn, role, text``; turns are taken
    in ascending order, null first, then by role and text.  A null role or text
    counts as one blank, and rows with a null conv_id are one conversation.
    Blank turns and those whose role and text came before are always deleted.
    """
    def run(batches):
        rows = ({"conv_id": c, "place": i, "edit": e, "fault": f, "turn": t, "role": role, "text": text}
                for c, edits in _conversations(batches) for i, (e, f, t, _, role, text) in enumerate(edits))
        return _batches(rows, _arrow(TURN_SCHEMA))
    return _ordered(conversations).mapInArrow(run, TURN_SCHEMA)


def repair_audits(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair and the SHA-256 of the result.

    ``gaps`` are the missing turn numbers, ``blank, duplicate, truncated`` count
    each turn's first fault and ``illegal`` the neighbours whose roles can't
    follow each other.  The digest is of the repaired ``role:text`` lines.
    Rows are read as in :func:`repaired_turns`.  ``conv_ids`` (a ``conv_id``
    column) names conversations to report even if they have no turns.
    """
    def run(batches):
        return _batches(({"conv_id": c} | audit(edits) for c, edits in _conversations(batches)), _arrow(AUDIT_SCHEMA))
    audits = _ordered(conversations).mapInArrow(run, AUDIT_SCHEMA)
    if conv_ids is None:
        return audits
    empty = audit(())
    wanted = conv_ids.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    return (wanted.join(audits, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(empty[c])).alias(c) for c in audits.columns[1:]]))
