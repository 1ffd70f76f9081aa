"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has the roles ``(system? (user assistant)+)?``, named by their
first letters. Each turn is kept (K, free), given the role user or assistant (R, costs 1)
or deleted (D, 2); turns without text can be inserted anywhere (I, 5). Blank turns and
repeats of an earlier turn must be deleted; a turn whose text does not end in a full
stop, exclamation or question mark adds 5 unless it is deleted. Of equally cheap audits,
the letters of all edits in order, the alphabetically first is taken.

Conversations are read from their ends as signatures of roles and faults. Their suffixes
form a word graph in which equal suffixes, and suffixes that leave the same choices, share
a node. The cheapest next edit in each state of the grammar is worked out once for each
node, for all conversations of a Python worker, and the graph stays at some dozens of nodes.

Turns are shuffled once and streamed in order of ``turn`` (nulls first, then role and
text), first without their texts and then with them, so a task holds no conversation's
texts, only some 100 bytes a turn. A null role or text counts as empty, a null conv_id as
one conversation. Columns other than conv_id, turn, role and text are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
FINE, TRUNCATED, GONE = range(3)
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States of the grammar by the last role's letter; a repaired conversation ends in "" or "a".
STATES = ("", "s", "u", "a")
LEGAL = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}
_BATCH_BYTES = 4_000_000


def _due(state: str) -> str:
    """The role that a repaired conversation can always go on with."""
    return "a" if state == "u" else "u"


def _allowed(state: str, letter: str) -> bool:
    return letter == _due(state) or (not state and letter == "s")


class RepairGraph:
    """Word graph of signature suffixes; each node has the best next edit and relative cost by state."""

    def __init__(self) -> None:
        self.nodes: list[tuple[tuple[str, int], ...]] = []
        self.numbers: dict[tuple[tuple[str, int], ...], int] = {}
        self.arcs: dict[tuple[int, str, int], tuple[int, int]] = {}
        self.end, self.end_cost = self._node({"": (0, ""), "a": (0, "")})

    def _node(self, best: dict[str, tuple[int, str]]) -> tuple[int, int]:
        """Number of the node with these (cost, edit) choices, insertions added, and its least cost."""
        for _ in STATES:
            for state in STATES:
                after = best.get(_due(state))
                if after:
                    inserted = (after[0] + INSERT, "I")
                    best[state] = min(best.get(state, inserted), inserted)
        least = min(cost for cost, _ in best.values())
        node = tuple((best[state][1], best[state][0] - least) for state in STATES)
        if node not in self.numbers:
            self.numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self.numbers[node], least

    def before(self, fault: int, letter: str, node: int) -> tuple[int, int]:
        """The node of the suffix that starts one turn earlier, and the cost that this adds to all states."""
        arc = self.arcs.get((fault, letter, node))
        if arc is None:
            later = dict(zip(STATES, (cost for _, cost in self.nodes[node]), strict=True))
            best = {}
            for state in STATES:
                options = [(DELETE + later[state], "D")]
                if fault != GONE:
                    extra = CUT_OFF if fault == TRUNCATED else 0
                    options.append((RETYPE + extra + later[_due(state)], "R"))
                    if _allowed(state, letter):
                        options.append((extra + later[letter], "K"))
                best[state] = min(options)
            arc = self.arcs[fault, letter, node] = self._node(best)
        return arc

    def repair(self, faults: bytearray, letters: str) -> tuple[int, str]:
        """Cost and audit of the cheapest repair of turns with these faults and role letters."""
        trace, cost = [self.end], self.end_cost
        for fault, letter in zip(reversed(faults), reversed(letters), strict=True):
            node, more = self.before(fault, letter, trace[-1])
            trace.append(node)
            cost += more
        cost += self.nodes[trace[-1]][0][1]
        audit, state, turn = [], "", 0
        while edit := self.nodes[trace[-1]][STATES.index(state)][0]:
            audit.append(edit)
            if edit != "D":
                state = letters[turn] if edit == "K" else _due(state)
            if edit != "I":
                trace.pop()
                turn += 1
        return cost, "".join(audit)


@lru_cache(maxsize=1)
def repair_graph() -> RepairGraph:
    """The graph that all conversations of this Python worker share."""
    return RepairGraph()


def _signature(heads: Iterator[tuple]) -> tuple[dict[str, int], bytearray, str]:
    """Counts, faults and role letters of a conversation's turns."""
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    seen, faults, letters, first, last, turns = set(), bytearray(), [], None, None, 0
    for _, _, turn, role, _, fault, same in heads:
        letter = role[:1] or " "
        if fault == GONE:
            counts["blank"] += 1
        elif same in seen:
            counts["duplicate"] += 1
            fault = GONE
        elif fault == TRUNCATED:
            counts["truncated"] += 1
        seen.add(same)
        if letters and letters[-1] + letter not in LEGAL:
            counts["illegal"] += 1
        faults.append(fault)
        letters.append(letter)
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
    if turns:
        counts["gaps"] = last - first + 1 - turns
    return counts, faults, "".join(letters)


def _edited(turns: Iterator[tuple], audit: str) -> Iterator[tuple[str, int | None, str, str]]:
    """(edit, turn, role, text) of every turn, inserted and deleted ones included."""
    state = ""
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)[2:5]
        if edit != "D":
            state = role[:1] if edit == "K" else _due(state)
        yield edit, turn, role if edit in "KD" else _ROLES[state], text


def _streamed(turns: DataFrame, results: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``results`` makes of each conversation, given its id, counts, cost, audit and edited turns."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", GONE).when(end.isin(*".!?"), FINE).otherwise(TRUNCATED)
    rows = turns.select("conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"), F.col("turn").cast("bigint"),
                        role.alias("role"), text.alias("text"), fault.alias("fault"), F.xxhash64(role, text).alias("same"),
                        F.substring(text, 1, 32).alias("start"))
    rows = (rows.withColumn("text", F.when(F.col("with_text"), F.col("text"))).repartition("conv_id")
            .sortWithinPartitions("conv_id", "with_text", "turn", "role", "start", "same").drop("start"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = repair_graph()
        found, size = [], 0
        read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for conv_id, own in groupby(read, itemgetter(0)):
            parts = groupby(own, itemgetter(1))
            counts, faults, letters = _signature(next(parts)[1])
            cost, audit = graph.repair(faults, letters)
            for row in results(conv_id, counts, cost, audit, _edited(next(parts)[1], audit)):
                found.append(row)
                size += 100 + len(row[-1])
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)], names)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return rows.withColumn("conv_id", F.col("conv_id").cast("bigint")).mapInArrow(stream, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, ``place`` from 0, ``edit``, turn (null if inserted), role and text."""
    def results(conv_id, counts, cost, audit, edited) -> Iterator[tuple]:
        kept = (row for row in edited if row[0] != "D")
        return ((conv_id, place, *row) for place, row in enumerate(kept))

    return _streamed(turns, results, "conv_id bigint, place bigint, edit string, turn bigint, role string, text string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps in turn numbers, faults, illegal steps, cost, audit and repaired text's digest.

    A turn counts for its first fault only: blank, duplicate, truncated. The
    digest is the SHA-256 of the repaired ``role:text`` lines.
    """
    def results(conv_id, counts, cost, audit, edited) -> Iterator[tuple]:
        digest, first = hashlib.sha256(), True
        for edit, _, role, text in edited:
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield conv_id, *counts.values(), cost, audit, digest.hexdigest()

    return _streamed(turns, results, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                     "illegal bigint, cost bigint, audit string, repaired_sha256 string")
