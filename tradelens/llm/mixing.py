"""Mix sources to target weights in blocks of equal numbers of words.

Blocks go to sources by highest quotients (Sainte-Laguë), shard after shard, so
every shard of the mix has whole numbers of blocks in the wanted proportions. A
source is read in a seeded order of its documents, again from the start where
its quota is larger than itself; its blocks follow one another in that order, so
only the document at a quota's end is cut.

Words are runs of characters other than ASCII white space. A null source is a
source; null and empty texts have no words and take no part. Rows that repeat
are documents of their own. Only totals per source, as many as have weights,
reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARDS = 64
#: Each source's order is made of at least so many parts, and of more where these would hold over PART_WORDS words on
#: average; a part is sorted by one task.
PARTS, PART_WORDS = 1024, 2_000_000


def text_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], amount: float,
                   most: float = 2.0) -> dict[str | None, float]:
    """Share ``amount`` words by weight; no source gets more than ``most`` times its size.

    What a source cannot take is shared among the others by weight, until all
    fits or every source is full.
    """
    targets, left, open_sources = {}, float(amount), dict(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = [s for s, size in open_sources.items() if total <= 0 or left * weights[s] / total > most * size]
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        for s in full:
            targets[s] = most * open_sources.pop(s) if weights[s] > 0 else 0.0
            left -= targets[s]
    return targets


def highest_quotients(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the largest votes / (2 * own seats + 1), at most ``most`` each.

    All seats above a common quotient are awarded at once, the last ones singly.
    """
    seats = min(seats, int(most[votes > 0].sum()))
    above = lambda quotient: np.minimum(most, np.floor((votes / quotient + 1) / 2)).astype(np.int64)
    low, high = votes.max(initial=0) / (2 * seats + 2) / max(1, len(votes)), 2 * votes.max(initial=0) + 1
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if middle <= 0 or above(middle).sum() <= seats else (middle, high)
    given = above(high)
    queue = [(-votes[i] / (2 * given[i] + 1), i) for i in range(len(votes)) if votes[i] > 0 and given[i] < most[i]]
    heapify(queue)
    for _ in range(seats - int(given.sum())):
        i = queue[0][1]
        given[i] += 1
        heapreplace(queue, (-votes[i] / (2 * given[i] + 1) if given[i] < most[i] else np.inf, i))
    return given


@dataclass(frozen=True)
class SourcePlan:
    """A source's words, target, most words and number of blocks up to the end of each shard."""

    source: str | None
    size: int
    target: float
    most: int
    blocks: list[int]


def plan_mix(sizes: Mapping[str | None, int], targets: Mapping[str | None, float], block_words: int = BLOCK_WORDS,
             shards: int = SHARDS, most: float = 2.0) -> list[SourcePlan]:
    """Blocks of every source in every shard; a source's last block ends where ``most`` times its size does."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    votes = np.array([targets[s] for s in sources], float)
    room = np.array([-(-int(most * sizes[s]) // block_words) for s in sources], np.int64)
    total = round(votes.sum() / block_words)
    ends = [highest_quotients(votes, total * k // shards, room) for k in range(1, shards + 1)] if sources else []
    return [SourcePlan(s, sizes[s], float(targets[s]), int(most * sizes[s]), [int(e[i]) for e in ends]) for i, s in enumerate(sources)]


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words of each source."""
    return {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum(text_words(F.col("text"))).alias("size")).collect()}


def mix_places(docs: DataFrame, size: Column, plans: list[SourcePlan], block_words: int = BLOCK_WORDS,
               seed: int = 0) -> DataFrame:
    """Add a struct column ``mix`` to every row: size, source_size, target, taken and copies.

    ``copies`` lists the words and the shard of each copy that the mix takes.
    ``docs`` needs doc_id and source.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    n_parts = max(PARTS, *(-(-p.size // PART_WORDS) for p in plans), 0)
    rows = docs.select(own, key.alias("key"), size.alias("size"), place.alias("place"),
                       F.pmod(place, F.lit(n_parts)).alias("part"))
    parts = rows.groupBy("key", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("key", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    table = docs.sparkSession.createDataFrame(
        [("" if p.source is None else "=" + p.source, p.size, p.target, p.most, p.blocks) for p in plans],
        "key string, source_size bigint, target double, most bigint, blocks array<bigint>")
    within = Window.partitionBy("key", "part").orderBy("place", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = rows.join(parts, ["key", "part"]).join(F.broadcast(table), "key").withColumn("start", start)
    quota = F.least(F.coalesce(F.element_at("blocks", -1), F.lit(0)) * block_words, "most")

    def copy(k: Column) -> Column:
        first = F.col("start") + k * F.col("source_size")
        return F.struct(F.least(F.col("size"), quota - first).alias("words"),
                        F.size(F.filter("blocks", lambda end: end * block_words <= first)).alias("shard"))

    times = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(quota / F.greatest("source_size", F.lit(1))).cast("int")))
    copies = F.filter(F.transform(times, copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("bigint"), lambda total, c: total + c["words"])
    return placed.withColumn("copies", copies).select(
        "row.*", F.struct("size", "source_size", "target", taken.alias("taken"), "copies").alias("mix"))


def first_words(text: Column, words: Column) -> Column:
    """The start of a text up to the end of the given number of words."""
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.regexp_replace(F.array_join(F.slice(pieces, F.lit(1), words), ""), r"[\x20\x09-\x0D]+\z", "")


def cycled_weights(sources: Mapping[str | None, int], weights: tuple[float, ...]) -> dict[str | None, float]:
    """Weights in turn for the sources in order of code points, null last."""
    return {s: weights[i % len(weights)] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, seed: int = 0) -> DataFrame:
    """The mixed documents, one row for each copy; a copy at a quota's end is cut. Columns are as in ``docs``."""
    sizes = source_sizes(docs)
    plans = plan_mix(sizes, source_targets(sizes, cycled_weights(sizes, weights), share * sum(sizes.values())))
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), "doc_id", "source")
    mixed = mix_places(rows, text_words(F.col("doc.text")), plans, seed=seed)
    copies = mixed.select("doc", F.col("mix.size").alias("size"), F.explode("mix.copies").alias("copy"))
    text = F.when(F.col("copy.words") < F.col("size"), first_words(F.col("doc.text"), F.col("copy.words").cast("int")))
    return copies.select(*(F.coalesce(text, F.col("doc.text")).alias(name) if name == "text"
                           else F.col(f"doc.`{name}`").alias(name) for name in docs.columns))
