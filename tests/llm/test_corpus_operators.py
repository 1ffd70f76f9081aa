"""Operators across documents against brute-force versions. All rows are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import line_dedup
from tradelens.llm.line_dedup import drop_repeated_lines, repeated_lines
from tradelens.llm.mixing import (
    cycled_weights, first_words, highest_quotients, mix_documents, source_sizes, source_targets, text_words,
)
from tradelens.llm.near_duplicates import _unchecked_pairs, _within_reach, drop_near_duplicates, duplicate_classes, parity_map
from tradelens.llm.nearest_vectors import nearest_neighbours
from tradelens.llm.url_rules import UrlRule, judge_urls

SCHEMA = "doc_id long, text string, source string, key string, label string, row string"


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(n)]


def edited(rng, own, changes):
    own = list(own)
    for _ in range(changes):
        own[rng.randrange(len(own))] = "edit" + str(rng.random())[2:6]
    return own


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "k", "l", "r") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = words(rng, 90)
        rows += [" ".join(edited(rng, base, k % 3)) for k in range(1 + group % 5)]
    return [*rows, rows[0], "few words", "few words", "few  words", None, None, "", " \n"]


def shingles(text):
    own = text.lower().split()
    grams = [tuple(own[i:i + 5]) for i in range(len(own) - 4)] or [tuple(own)]
    seen = {}
    return {(g, seen.setdefault(g, []).append(0) or len(seen[g])) for g in grams}


def test_classes_equal_the_closure_of_all_pairs(spark, texts):
    label = list(range(len(texts)))
    bags = [shingles(t) if t and t.split() else None for t in texts]
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)])
    assert {r["doc_id"]: r["class_id"] for r in duplicate_classes(docs).collect()} == dict(enumerate(label))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_a_large_group_of_edited_copies_is_one_class(spark):
    rng = random.Random(9)
    base, other = words(rng, 300), words(rng, 300)
    rows = [" ".join(edited(rng, base, k % 7)) for k in range(1000)] + [" ".join(other)]
    classes = {r["doc_id"]: r["class_id"] for r in duplicate_classes(table(spark, [(i, t, "s") for i, t in enumerate(rows)])).collect()}
    assert classes == {i: 0 for i in range(1000)} | {1000: 1000}


def test_texts_out_of_reach_of_other_classes_leave_their_bucket(spark):
    texts = {"a": [*range(20)], "b": [*range(18), 100, 101], "c": [*range(8), *range(200, 212)], "d": [*range(300, 320)],
             "e": [*range(300, 318), 400, 401], "f": [*range(8)]}
    labels = {"a": "a", "b": "b", "c": "c", "d": "d", "e": "d", "f": "f"}
    bags = spark.createDataFrame([(k.encode(), bag) for k, bag in texts.items()], "key binary, bag array<int>")
    left = spark.createDataFrame([(1, k.encode(), labels[k].encode()) for k in "abcde"] + [(2, b"c", b"c"), (2, b"f", b"f")],
                                 "band long, key binary, label binary")
    near = {(r["band"], bytes(r["key"]).decode()) for r in _within_reach(left, bags, 0.8).collect()}
    assert near == {(1, "a"), (1, "b"), (2, "f")}


def test_texts_of_a_bucket_that_differ_too_much_are_not_paired(spark):
    rng = random.Random(6)
    base = rng.sample(range(-2**31, 2**31), 200)
    bags = [base[:150] + rng.sample(range(-2**31, 2**31), 50) for _ in range(40)] + [base, base[:185] + base[:5], base[:120]]
    rows = [(1, f"{k:02}".encode(), f"{k:02}".encode(), 0.0, bag) for k, bag in enumerate(bags)]
    left = spark.createDataFrame(rows, "band long, key binary, label binary, turn double, bag array<int>")
    pairs = _unchecked_pairs(left.drop("bag"), left.select("key", "bag", parity_map(F.col("bag")).alias("bits")), 1, 0.8)
    assert [(bytes(r["a"]), bytes(r["b"])) for r in pairs.collect()] == [(b"40", b"41")]


def test_near_duplicates_are_found_without_broadcasts(spark):
    rng = random.Random(4)
    base = words(rng, 60)
    classes = duplicate_classes(table(spark, [(i, " ".join(edited(rng, base, i % 3)), "s") for i in range(20)]))
    assert classes.count() == 20 and "Broadcast" not in classes._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_equal_a_search_of_all_pairs(spark):
    rng = random.Random(6)
    bases = [words(rng, rng.randint(4, 25)) for _ in range(12)]
    rows = [(i, "\n".join([*(" ".join(edited(rng, rng.choice(bases), rng.randint(0, 3))) for _ in range(5)), "ok", ""]), "s")
            for i in range(40)] + [(40, None, "s"), (41, "", None)]
    expected, seen, equal = {}, [], set()
    for i, text, _ in rows:
        for k, line in enumerate((text or "").split("\n")):
            own = frozenset(w for w in re.split(r"\s+", line) if w)
            similar = len(own) >= 3 and any(len(own & o) >= 0.8 * len(own | o) for o in seen)
            if own and (line in equal or similar):
                expected.setdefault(i, []).append(k)
            equal.add(line)
            if len(own) >= 3:
                seen.append(own)
    docs = table(spark, rows)
    assert {r["doc_id"]: r["lines"] for r in repeated_lines(docs).collect()} == expected
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    for i, text, _ in rows:
        lines = None if text is None else [x for k, x in enumerate(text.split("\n")) if k not in expected.get(i, [])]
        if i in expected and not "".join(lines).strip():
            assert i not in left
        else:
            assert left[i] == (lines and "\n".join(lines))


def test_prefix_words_of_lines_are_dealt_out_about_once(spark, monkeypatch):
    rng = random.Random(8)
    lines = line_dedup.distinct_lines(table(spark, [(i, " ".join(words(rng, 60)), "s") for i in range(50)])).cache()
    find, dealt = line_dedup.prefix_words, []
    monkeypatch.setattr(line_dedup, "prefix_words", lambda *some: dealt.append(find(*some)) or dealt[-1])
    assert line_dedup.later_lines(lines).count() == 0
    assert sum(rows.count() for rows in dealt) < 1.5 * find(lines).count()


def test_very_long_lines_that_differ_are_no_candidates(spark, monkeypatch):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)]
    docs = table(spark, [(i, " ".join(rng.sample(vocabulary, 300)), "s") for i in range(40)])
    verify, candidates = line_dedup._verified, []
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *rest: candidates.append(pairs.count()) or verify(pairs, *rest))
    assert repeated_lines(docs).count() == 0
    assert candidates == [0, 0]


def test_seats_equal_one_by_one_awards():
    rng = np.random.default_rng(3)
    for _ in range(50):
        votes, most = rng.integers(0, 50, 6).astype(float), rng.integers(0, 30, 6)
        seats, given = int(rng.integers(0, 60)), np.zeros(6, int)
        for _ in range(seats):
            quotient = np.where((given < most) & (votes > 0), votes / (2 * given + 1), -1)
            if quotient.max() > 0:
                given[quotient.argmax()] += 1
        assert highest_quotients(votes, seats, most).tolist() == given.tolist()


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, rng.randint(0, 400))), [None, "a", "b", "b", "b"][i % 5]) for i in range(200)]
    docs = table(spark, [*rows, rows[0], (None, "x y", "a"), (7, None, "a")])
    sizes = source_sizes(docs)
    targets = source_targets(sizes, cycled_weights(sizes, (5, 2, 1)), 1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[s] for s, t in targets.items()) and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mix_documents(docs, (5, 2, 1), 1.5)
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(text_words(F.col("text"))).alias("n")).collect()}
    assert mixed.columns == docs.columns and all(abs(got[s] - t) <= 128 for s, t in targets.items())
    assert mix_documents(docs.limit(0), (5, 2, 1), 1.5).count() == 0
    small = table(spark, [(0, "w " * 30, "a"), (1, "w " * 3, "b"), (2, "w " * 5000, "c")])
    taken = {r["source"]: r["n"] for r in mix_documents(small, (5, 2, 1), 1.5).groupBy("source").agg(
        F.sum(text_words(F.col("text"))).alias("n")).collect()}
    assert taken["a"] == 60 and taken.get("b", 0) <= 6 and abs(taken["c"] - 7483.5) <= 16
    cut = spark.createDataFrame([("  a b\n\nc  d ", 3)], "t string, n int").select(first_words(F.col("t"), F.col("n"))).first()[0]
    assert cut == "a b\n\nc"


def test_neighbours_are_near_and_exactly_scored(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 16))
    x[300:] = x[:300] + 0.3 * rng.normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, 5).collect()
    x, hits = x.astype(np.float32).astype(float), 0
    for q in range(0, 600, 10):
        score = x @ x[q]
        score[q] = -np.inf
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 300 and len(found) == 300
    assert nearest_neighbours(vectors.limit(0), F.lit(True), 5).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 13, 21, 400])
def test_every_query_finds_as_many_as_there_are(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, 8))
    x[0] *= 50  # one vector much longer than the rest
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.lit(True), 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {i: min(20, n - 1) for i in range(n) if n > 1}


def test_longest_fitting_rule_wins(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "blog.example.net", "/"),
             UrlRule("block", "org", "/a/b/")]
    urls = ["http://x.example.net/en/1", "https://EXAMPLE.net/fr?q=/en/", "http://notexample.net", "http://a.blog.example.net/en/",
            "https://example.org/a/b/c#d", "https://example.org/a", "http://net", "no scheme", None, "http://?x", "http://planet/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")

    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
