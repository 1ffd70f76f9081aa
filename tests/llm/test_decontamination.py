"""Benchmark passages in documents, against a plain search. All texts are made up."""

import hashlib
import random
import re

import pytest

from tradelens.llm import decontamination
from tradelens.llm.queries import contaminated_documents


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search(text, items):
    """Compare every window of every item with every place of the text."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(len(own), 10)
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    names = ",".join(sorted(map(str, found)))
    return len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ésa", "ésa", "x1", "2", "rare", "日本", "a"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 25])))) for k in range(2, 14)]
    items += [(100, items[0][1]), (101, "the the the the the the the the the the the the"), (102, None), (103, " .!"), (104, "Only-THREE words")]
    texts = [None, "", "...", "the " * 40, "only three  Words", "only three wordsx", "ONLY\nthree\x01words only three words"]
    for _ in range(40):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 20))) for _ in range(3)]
        texts.append(" | ".join([parts[0], rng.choice(items)[1] or "", parts[1], " ".join(words_of(rng.choice(items)[1])[1:12]), parts[2]]))
    docs = [(k, t, "tag") for k, t in enumerate(texts)] + [(None, texts[4], "tag"), (5, texts[4], "tag"), (4, texts[4], "tag")]
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(docs, "doc_id long, text string, items string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


@pytest.mark.parametrize("block", [decontamination.BLOCK_WINDOWS, 20])
def test_every_word_in_a_passage_is_found(spark, tables, monkeypatch, block):
    folder, docs, items = tables
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    got = [tuple(r) for r in contaminated_documents(spark, folder).collect()]
    want = [(name, *search(text, items)) for name, text, _ in docs]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({row[3] for row in want}) > 3


def test_empty_tables(spark, tables):
    folder, _, _ = tables
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    assert decontamination.contaminated_words(docs.limit(0), items).count() == 0
    rows = decontamination.contaminated_words(docs, items.limit(0)).collect()
    assert len(rows) == docs.count() and all(r["n_hit"] == 0 and r["items"] == [] for r in rows)


def test_no_python_workers(spark, tables):
    plan = contaminated_documents(spark, tables[0])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
