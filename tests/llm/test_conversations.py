"""Conversation repair against an exhaustive search. All chat turns are made up for these tests."""

import heapq
import random
import re

import pytest

from tradelens.llm.conversations import FINE, GONE, TRUNCATED, RepairGraph, audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(faults, letters):
    """Best (cost, audit) by trying all edit sequences in order of cost and alphabet."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, turn, roles = heapq.heappop(heap)
        if turn == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (turn, roles[-1:], len(roles) > 0)
        if state in done:
            continue
        done.add(state)
        steps = [(5, "I", 0, r) for r in "ua"]
        if turn < len(letters):
            extra = 5 if faults[turn] == TRUNCATED else 0
            steps.append((2, "D", 1, ""))
            if faults[turn] != GONE:
                steps += [(extra, "K", 1, letters[turn])] + [(1 + extra, "R", 1, r) for r in "ua"]
        for more, edit, step, role in steps:
            if re.fullmatch("(s|s?(ua)*u?)", roles + role):
                heapq.heappush(heap, (cost + more, audit + edit, turn + step, roles + role))


def test_repairs_are_the_cheapest_and_first_by_alphabet():
    rng, graph = random.Random(5), RepairGraph()
    for _ in range(3000):
        n = rng.randint(0, 8)
        letters, faults = "".join(rng.choices("suax", k=n)), bytearray(rng.choices([FINE, FINE, TRUNCATED, GONE], k=n))
        assert graph.repair(faults, letters) == cheapest(faults, letters), (letters, faults)
    assert len(graph.nodes) < 200


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Why?", "x"), (1, 2, "assistant", "So.", "x"),
        (2, 0, "user", "Hi!", "x"), (2, 0, "user", "Hi!", "x"), (2, 5, "user", "Fine.\n", "x"),
        (3, None, None, None, "x"), (3, 1, "assistant", " \t", "x"),
        (None, 3, "assistant", "Cut", "x"), (4, None, "user", "One. ", "x"), (4, None, "assistant", "Two.", "x")], SCHEMA)


def test_every_kind_of_fault_is_counted_once(spark, turns):
    got = {r["conv_id"]: tuple(r)[1:8] for r in audit_conversations(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 0, 2, 3, "KDR"), 3: (0, 2, 0, 0, 1, 4, "DD"),
                   None: (0, 0, 0, 1, 0, 2, "D"),
                   # turns without a number are in order of role: assistant, user
                   4: (0, 0, 0, 0, 0, 2, "RR")}


def test_repaired_turns_follow_the_grammar(spark, turns):
    rows = sorted((r for r in repair_conversations(turns).collect() if r["conv_id"] == 2), key=lambda r: r["place"])
    assert [(r["edit"], r["turn"], r["role"], r["text"]) for r in rows] == [("K", 0, "user", "Hi!"), ("R", 5, "assistant", "Fine.\n")]
    assert repair_conversations(turns.limit(0)).count() == audit_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_streams(spark):
    rng = random.Random(1)
    rows = [(7, k, rng.choice(["user", "assistant"]), f"Turn {k}{rng.choice(['.', ''])}", "x") for k in range(20_000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        audit, = audit_conversations(table).collect()
        repaired = repair_conversations(table).orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert re.fullmatch("s?(ua)+", "".join(r["role"][0] for r in repaired))
    assert len(repaired) == len(audit["audit"].replace("D", ""))
