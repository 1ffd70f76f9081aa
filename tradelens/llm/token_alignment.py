"""Align the tokens of a byte-level BPE tokenizer (A) with those of a sentencepiece model (B).

Both see a text behind one more blank. Offsets where a token of A and one of B both end
cut a text into groups; each cut links the two tokens that end there. A text whose tokens
do not spell it has no tokens, like a null or empty one; in any other, the bytes of the
tokens up to one tell where it ends.

No token of either kind runs from a character on into a blank or line feed behind it, so
texts are cut there. A Python worker encodes each different cut once, many at a time, and
remembers it within a bound.

Tokens and links of all documents are checkpointed. How often a pair of ids is linked in
the whole corpus is counted from there. The most frequent pairs then go to all tasks, a
table of fixed size; what remains is joined by pair, and none of that is frequent. Rows
that repeat are counted and returned each.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradelens.llm.kept import kept, release
from tradelens.llm.word_tokens import byte_letters
from tradelens.session import ensure_checkpoint_dir

#: Pairs of ids that all tasks hold with their counts: 24 bytes each.
FREQUENT_PAIRS = 200_000
#: Cuts that a Python worker remembers, about 600 bytes each; those not met again for half as many new ones are forgotten.
REMEMBERED = 200_000
#: Documents whose tokens or links are held together.
ROWS = 500
#: Characters of text that are looked up together, and of new cuts that are encoded together.
BLOCK, STRETCH = 250_000, 20_000
_CUT = re.compile(r"[ \n]\s*\S+(?:[^\S \n]\s*\S+)*")
_SPACE = "▁"


@dataclass(frozen=True)
class Tokenizers:
    """The two tokenizers: the JSON definition of A and the model file's content of B."""

    a: str
    b: bytes


def _ends(tokens: list[bytes]) -> np.ndarray:
    """Byte offset of each token's end in the text that the tokens spell."""
    return np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))


class Aligner:
    """Aligns texts cut by cut. A cut is (tokens of A, tokens of B, linked pairs, groups), or None if not spelt by its tokens."""

    def __init__(self, tokenizers: Tokenizers):
        self.a = Tokenizer.from_str(tokenizers.a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=tokenizers.b)
        byte_of = {letter: value for value, letter in enumerate(byte_letters())}
        added = self.a.get_added_tokens_decoder()
        self.a_bytes = [b"" if k in added else bytes(byte_of[c] for c in self.a.id_to_token(k)) for k in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(_SPACE, " ").encode() for k, p in enumerate(pieces)]
        #: Texts can be cut at blanks and line feeds if no piece of B runs across them.
        self.cuts = not any("\n" in piece or re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces)
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _encode(self, cuts: list[str]) -> list[tuple | None]:
        """Align cuts that stand one behind the other; a text before them takes the blank that B adds."""
        text = "".join([" a", *cuts])
        content = text.encode()
        a_ids, b_ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])
        a_bytes, b_bytes = [self.a_bytes[k] for k in a_ids], [self.b_bytes[k] for k in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == content:
            return [None] if len(cuts) == 1 else [self._encode([cut])[0] for cut in cuts]
        common, at, other = np.intersect1d(_ends(a_bytes), _ends(b_bytes), assume_unique=True, return_indices=True)
        last = np.searchsorted(common, 2 + np.cumsum([len(cut.encode()) for cut in cuts])).tolist()
        pairs = (np.array(a_ids)[at] * len(self.b_bytes) + np.array(b_ids)[other]).tobytes()
        a_names, b_names, at, other = list(map(str, a_ids)), list(map(str, b_ids)), (at + 1).tolist(), (other + 1).tolist()
        groups = [f"{a_names[i]}|{b_names[j]}" if k - i == m - j == 1 else f"{','.join(a_names[i:k])}|{','.join(b_names[j:m])}"
                  for i, k, j, m in zip(at, at[1:], other, other[1:])]
        found, g = [], int(np.searchsorted(common, 2))
        for end in last:
            found.append((at[end] - at[g], other[end] - other[g], array("q", pairs[8 * g + 8:8 * end + 8]), ";".join(groups[g:end])))
            g = end
        return found

    def _learn(self, cuts: set[str]) -> None:
        """Align new cuts, many at a time; one that ends in white space would run into the next and is aligned alone."""
        stretch, size = [], 0
        for cut in cuts:
            if cut[-1].isspace() or len(cut) > STRETCH:
                self.known[cut] = self._encode([cut])[0]
                continue
            stretch.append(cut)
            size += len(cut)
            if size > STRETCH:
                self.known.update(zip(stretch, self._encode(stretch), strict=True))
                stretch, size = [], 0
        if stretch:
            self.known.update(zip(stretch, self._encode(stretch), strict=True))

    def _cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text
        body = text.rstrip() if self.cuts else ""
        cuts = _CUT.findall(body) if body else [text]
        if len(body) < len(text) and body:
            cuts[-1] += text[len(body):]
        return cuts

    def align(self, texts: list[str | None]) -> Iterator[list[tuple]]:
        """The aligned cuts of each text, in order; none if it has no tokens."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < BLOCK:
                size += len(texts[last] or "")
                last += 1
            block = [self._cut(text) for text in texts[first:last]]
            if len(self.known) > REMEMBERED // 2:
                self.older, self.known = self.known, {}
            new = {cut for cuts in block for cut in cuts if cut not in self.known}
            again = new & self.older.keys()
            self.known.update((cut, self.older[cut]) for cut in again)
            self._learn(new - again)
            for cuts in block:
                found = [self.known[cut] for cut in cuts]
                yield [] if None in found else found
            first = last

    def forget(self) -> None:
        """Drop the remembered cuts; an idle Python worker would hold them while others work."""
        self.known, self.older = {}, {}


def aligner(tokenizers: Tokenizers) -> Aligner:
    """The aligner of a Python worker."""
    return kept(Aligner, tokenizers)


def token_groups(text: Column, tokenizers: Tokenizers) -> Column:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``: ids of A and B in order; empty without tokens."""

    @F.arrow_udf("string")
    def groups(column: pa.Array) -> pa.Array:
        return pa.array([";".join(cut[3] for cut in cuts) for cuts in aligner(tokenizers).align(column.to_pylist())], pa.string())

    return groups(text)


def aligned_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """doc_id, n_a, n_b, groups_sha256 (digest of :func:`token_groups`) and ``pairs``: each link as id of A * size of B + id of B."""
    columns = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "groups_sha256": pa.string(), "pairs": pa.list_(pa.int64())}

    def row(doc_id: int | None, cuts: list[tuple]) -> tuple:
        groups = ";".join([cut[3] for cut in cuts])
        return (doc_id, sum([cut[0] for cut in cuts]), sum([cut[1] for cut in cuts]),
                hashlib.sha256(groups.encode()).hexdigest() if cuts else "", np.frombuffer(b"".join([cut[2] for cut in cuts]), np.int64))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                rows = map(row, part.column(0).to_pylist(), aligner(tokenizers).align(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values(), strict=True)], list(columns))
        aligner(tokenizers).forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, pairs array<bigint>")


def _pair_scores(column: pa.Array, keys: np.ndarray, frequent: np.ndarray, best: np.ndarray) -> pa.StructArray:
    pairs, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
    known = keys[at] == pairs if len(pairs) else np.zeros(0, bool)

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])[ends]
        return np.diff(total, prepend=0).astype(np.int64)

    rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sums(~known))]), pa.int32()), pa.array(pairs[~known], pa.int64()))
    n_best, count = (best[at] & known, frequent[at] * known) if len(pairs) else (known, known)
    return pa.StructArray.from_arrays([pa.array(sums(n_best)), pa.array(sums(count)), rest], ["n_best", "count_sum", "rest"])


def pair_scores(column: pa.Array, keys: np.ndarray, frequent: np.ndarray, best: np.ndarray) -> pa.Array:
    """For each list of pairs: how many are the best of their id of B, the sum of their counts, and those not in ``keys``.

    Lists are scored some documents at a time, as a batch may hold millions of pairs.
    """
    return pa.concat_arrays([_pair_scores(column.slice(k, ROWS), keys, frequent, best) for k in range(0, max(len(column), 1), ROWS)])


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """For each document its tokens, groups and links, and how usual its links are in the whole corpus.

    n_best counts links whose pair is the most frequent one of its id of B, ties
    included; count_sum adds up the counts of all links.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = SentencePieceProcessor(model_proto=tokenizers.b).get_piece_size()
    tokens = aligned_tokens(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    most = F.max("n").over(Window.partitionBy(F.col("pair") % size))
    counts = (tokens.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
              .withColumn("best", F.col("n") == most).checkpoint())
    table = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    keys, frequent, best = (table[name].to_numpy() for name in ("pair", "n", "best"))

    @F.arrow_udf("struct<n_best bigint, count_sum bigint, rest array<bigint>>")
    def score(column: pa.Array) -> pa.Array:
        release()
        return pair_scores(column, keys, frequent, best)

    scored = tokens.withColumn("score", score(F.col("pairs")))
    rest = (scored.select("row", F.explode("score.rest").alias("pair")).join(counts, "pair").groupBy("row")
            .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more")))
    n_links = F.size("pairs").cast("bigint")
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        (F.col("score.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("score.count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
