"""Token alignment against a plain version that encodes whole texts. All texts are made up."""

import hashlib
import os
import random
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradelens.llm import token_alignment
from tradelens.llm.kept import release
from tradelens.llm.queries import aligned_documents
from tradelens.llm.token_alignment import Aligner, Tokenizers
from tradelens.llm.word_tokens import byte_letters, word_tokens

PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", " \n ", "\n  ", "the", "Wörter", "日本語", "🙂🙂", "é", "é", "☃", "'s", "don't", "12345",
         "...", "<|endoftext|>", "</s>", "<0x41>", "\x00", "\x1c", "\x85", " ", "​", "　", "﻿", "ﬁ", "İ", "x" * 60]


def plain(text, a, b):
    """Whole texts, ends by bytes alone: (n_a, n_b, links, groups)."""
    if not text:
        return 0, 0, [], ""
    byte_of = {c: k for k, c in enumerate(byte_letters())}
    encoded = a.encode(" " + text, add_special_tokens=False)
    ids = b.encode(text)
    own = [bytes(byte_of[c] for c in t) for t in encoded.tokens]
    other = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, b.id_to_piece(i)) for i in ids)]
    if not b"".join(own) == b"".join(other) == (" " + text).encode():
        return 0, 0, [], ""
    links, groups, i, k, size_a, size_b = [], [], 0, 0, 0, 0
    n = m = 0
    while n < len(own):
        size_a += len(own[n])
        n += 1
        while size_b < size_a:
            size_b += len(other[m])
            m += 1
        if size_a == size_b:
            links.append((encoded.ids[n - 1], ids[m - 1]))
            groups.append(",".join(map(str, encoded.ids[i:n])) + "|" + ",".join(map(str, ids[k:m])))
            i, k = n, m
    return len(own), len(other), links, ";".join(groups)


@pytest.fixture(scope="module")
def files():
    root = os.environ["TOKENIZER_DIR"]
    a, b = os.path.join(root, "byte_bpe_50k.json"), os.path.join(root, "piece_bpe_32k.model")
    plain_a = Tokenizer.from_file(a)
    plain_a.encode_special_tokens = True
    with open(a, encoding="utf-8") as x, open(b, "rb") as y:
        return Tokenizers(x.read(), y.read()), plain_a, sentencepiece.SentencePieceProcessor(model_file=b)


def texts(n):
    rng = random.Random(2)
    some = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(n)]
    return [None, "", " ", "a▁b", "plain words, as usual.\nNext line", *some]


def test_cuts_do_not_change_the_tokens(files):
    tokenizers, a, b = files
    own = Aligner(tokenizers)
    assert own.cuts
    some = texts(5000)
    for text, cuts in zip(some, own.align(some), strict=True):
        got = (sum(cut[0] for cut in cuts), sum(cut[1] for cut in cuts),
               [divmod(pair, b.get_piece_size()) for cut in cuts for pair in cut[2]], ";".join(cut[3] for cut in cuts))
        assert got == plain(text, a, b), repr(text)


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 5])
def test_counts_cover_the_whole_corpus(spark, files, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    _, a, b = files
    rows = [(k, t, "x") for k, t in enumerate(texts(60))] + [(None, "plain words", "x"), (3, "plain words", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, pair string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [(name, plain(text, a, b)) for name, text, _ in rows]
    counts = Counter(link for _, (_, _, links, _) in found for link in links)
    most = Counter()
    for (_, other), n in counts.items():
        most[other] = max(most[other], n)
    want = [(name, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for name, (n_a, n_b, links, groups) in found]
    got = [tuple(r) for r in aligned_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    assert token_alignment.align_documents(empty, files[0]).count() == 0


def test_a_worker_holds_few_cuts_and_none_between_tasks(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    monkeypatch.setattr(token_alignment, "BLOCK", 1)
    own, learned = Aligner(files[0]), []
    learn = own._learn
    monkeypatch.setattr(own, "_learn", lambda cuts: (learned.extend(cuts), learn(cuts)))
    for _ in own.align([f"usual w{k}" for k in range(500)]):
        assert len(own.known) + len(own.older) <= 106
    assert learned.count(" usual") == 1
    own.forget()
    assert not own.known and not own.older


def test_a_worker_keeps_one_tokenizer_at_most(files):
    first = weakref.ref(token_alignment.aligner(files[0]))
    assert token_alignment.aligner(files[0]) is first()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        second = weakref.ref(word_tokens(f.read()))
    assert first() is None and second() is not None
    release()
    assert second() is None


def test_scores_of_a_large_batch_need_little_memory():
    documents, links = 5000, 400
    pairs = pa.ListArray.from_arrays(pa.array(np.arange(documents + 1) * links, pa.int32()), pa.array(np.arange(documents * links) % 100))
    tracemalloc.start()
    scores = token_alignment.pair_scores(pairs, np.arange(100), np.full(100, 3), np.arange(100) < 25)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(map(str, scores.to_pylist())) == {str({"n_best": links // 4, "count_sum": 3 * links, "rest": []})}
    assert peak < 8 * documents * links
