"""Find licence texts in documents by the Dice coefficient of word bigrams.

Texts are reduced to lower-case words of letters and digits. Wherever enough of
a template's bigrams lie close together, the passage from one shared bigram to
another is compared with the template: twice the shared bigrams over the bigrams
of both. A passage can only reach the threshold if its length is within bounds
that follow from the template's, so most templates are never compared.

Whole texts are scanned where they lie. Null and empty texts have no licence.
Where passages overlap, the one that shares most bigrams counts.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.licence_texts import LICENCE_TEXTS
from tradelens.llm.textblocks import NON_ALPHANUMERIC, text_blocks, word_windows

LEAST_DICE = 0.85
FOUND = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])


class Templates:
    """Bigrams of all templates in one sorted array, and which template has which."""

    def __init__(self, texts: Sequence[tuple[str, str]], least: float):
        self.names, self.least = [name for name, _ in texts], least
        self.bags: list[Counter] = []
        for _, text in texts:
            block = next(text_blocks(pa.array([text])))
            self.bags.append(Counter(word_windows(block.words(NON_ALPHANUMERIC, fold=True), 2)[1].tolist()))
        self.bigrams = np.array(sorted(set().union(*self.bags)), np.uint64)
        self.owners = np.array([[b in bag for bag in self.bags] for b in self.bigrams.tolist()])

    def passages(self, bigrams: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int, int, float, int]]:
        """(text, first bigram, bigrams, template, dice, shared) of passages that reach the threshold."""
        at = np.minimum(np.searchsorted(self.bigrams, bigrams), len(self.bigrams) - 1)
        known = np.flatnonzero(self.bigrams[at] == bigrams)
        for k, bag in enumerate(self.bags):
            size = bag.total()
            fewest = int(np.ceil(self.least * size / (2 - self.least) - 1e-9))
            longest = int(size * (2 - self.least) / self.least + 1e-9)
            own = known[self.owners[at[known], k]]
            last = np.searchsorted(own, own + longest) - 1
            last = np.minimum(last, np.searchsorted(doc[own], doc[own], side="right") - 1)
            free = 0
            for i in np.flatnonzero(last - np.arange(len(own)) + 1 >= fewest):
                if i >= free and (best := self._best(bigrams, own[i:last[i] + 1], bag, size)):
                    dice, shared, length = best
                    yield int(doc[own[i]]), int(own[i]), length, k, dice, shared
                    # A start a little later may fit better; past that, passages must not overlap.
                    if dice > 0.999:
                        free = int(np.searchsorted(own, own[i] + length))

    def _best(self, bigrams: np.ndarray, places: np.ndarray, bag: Counter, size: int) -> tuple[float, int, int] | None:
        """Best end for a passage that starts at the first of ``places``."""
        left, shared, best = dict(bag), 0, None
        for place in places.tolist():
            value = int(bigrams[place])
            if left[value]:
                left[value] -= 1
                shared += 1
                length = place - int(places[0]) + 1
                dice = 2 * shared / (length + size)
                if dice >= self.least and (best is None or dice > best[0]):
                    best = dice, shared, length
        return best


def find_licences(text: Column, texts: Sequence[tuple[str, str]] = LICENCE_TEXTS, least: float = LEAST_DICE) -> Column:
    """Array of the licences in a text: name, dice, first word (from 0) and number of words."""

    @F.arrow_udf("array<struct<licence:string,dice:double,first_word:bigint,n_words:bigint>>")
    def find(column: pa.Array) -> pa.Array:
        templates, rows = Templates(texts, least), []
        for block in text_blocks(column):
            words = block.words(NON_ALPHANUMERIC, fold=True)
            first, bigrams = word_windows(words, 2)
            begin = np.searchsorted(words.doc, np.arange(block.count))
            found: list[list[dict]] = [[] for _ in range(block.count)]
            taken: dict[int, list[tuple[int, int]]] = {}
            passages = sorted(templates.passages(bigrams, words.doc[first]), key=lambda p: (-p[5], -p[4], p[1], p[3]))
            for doc, start, length, k, dice, _ in passages:
                word = int(first[start] - begin[doc])
                spans = taken.setdefault(doc, [])
                at = bisect(spans, (word, 0))
                if (not at or spans[at - 1][1] < word) and (at == len(spans) or word + length < spans[at][0]):
                    spans.insert(at, (word, word + length))
                    found[doc].append({"licence": templates.names[k], "dice": dice, "first_word": word, "n_words": length + 1})
            rows += [sorted(own, key=lambda f: f["first_word"]) for own in found]
        return pa.array(rows, pa.list_(FOUND))

    return find(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per licence passage: doc_id, licence, dice, first_word and n_words."""
    return docs.select("doc_id", F.explode(find_licences(F.col("text"))).alias("found")).select("doc_id", "found.*")
