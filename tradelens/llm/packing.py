"""Pack tokenised documents into fixed-length sequences with little padding.

Each task tokenises its documents and packs them in groups of bounded size with
best-fit decreasing, so no token crosses the network. A document longer than a
window is first cut into full windows; its rest, like any shorter document,
goes to the open window that it fills best. Sequences are padded to the window,
unless their length is a power of two; what would need much padding is cut into
such lengths. A null or empty text is its closing id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.kept import trim
from tradelens.llm.word_tokens import word_tokens

WINDOW = 2048
#: Tokens that a task packs together; its memory is a few times 4 bytes each.
GROUP_TOKENS = 1_000_000
#: Padding, as a share of the window, that is left where it falls.
SLACK = 0.03


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.size)]
        self.count = [0] * (2 * self.size)

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room that is enough."""
        node = least + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.size
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def pack_lengths(lengths: list[int], window: int = WINDOW, slack: float = SLACK) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) of each piece."""
    sequences: list[list[tuple[int, int, int]]] = []
    rests = []
    for doc, length in enumerate(lengths):
        full = length // window * window
        sequences += [[(doc, start, window)] for start in range(0, full, window)]
        if length > full:
            rests.append((length - full, doc, full))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    tree = OpenWindows(window)
    for length, doc, start in rests:
        room, sequence = tree.take(length) or (window, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append((doc, start, length))
        if room > length:
            tree.add(room - length, sequence)
    placed = []
    for pieces in sequences:
        used = sum(length for _, _, length in pieces)
        cuts = [used] if window - used <= slack * window else [1 << b for b in range(used.bit_length())[::-1] if used >> b & 1]
        placed += _cut(pieces, cuts)
    return [(doc, start, length, sequence, offset) for sequence, pieces in enumerate(placed)
            for offset, (doc, start, length) in zip(_offsets(pieces), pieces, strict=True)]


def _offsets(pieces: list[tuple[int, int, int]]) -> list[int]:
    return [0, *np.cumsum([length for _, _, length in pieces]).tolist()][:-1]


def _cut(pieces: list[tuple[int, int, int]], sizes: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut the pieces, in order, into sequences of exactly the given sizes."""
    pieces = pieces[::-1]
    for size in sizes:
        own = []
        while size:
            doc, start, length = pieces.pop()
            if length > size:
                pieces.append((doc, start + size, length - size))
                length = size
            own.append((doc, start, length))
            size -= length
        yield own


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece, with its document, place and ``ids``.

    ``docs`` needs doc_id and text, other columns are left out; ``tokenizer`` is
    the tokenizer's JSON definition. ``ids`` are little-endian unsigned 32-bit
    numbers; sequence ids are unique in the result and need not be consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokens(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids, names, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, ids, names, size
            places = pack_lengths([len(x) // 4 for x in ids], window)
            doc, start, length, at, offset = np.array(places, np.int64).reshape(-1, 5).T
            content = [ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in places]
            batch = pa.RecordBatch.from_arrays([
                pa.array(names, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array(content, pa.binary()), pa.array(np.array([len(x) // 4 for x in ids], np.int64)[doc]),
                pa.array(at + sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(at.max()) + 1
            ids, names, size = [], [], 0
            return batch

        for batch in batches:
            for name, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids.append(encoder.encode(text.as_py() or "") + end)
                names.append(name.as_py())
                size += len(ids[-1]) // 4
                if size >= group_tokens:
                    yield packed()
        if ids:
            yield packed()
        trim()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
