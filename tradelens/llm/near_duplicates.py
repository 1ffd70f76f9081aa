"""Classes of near-duplicate texts by weighted MinHash, banding and verification.

Exact copies share one key, so only different texts are compared. Texts that
agree in a band of their signatures are candidates. A bucket is not expanded
into pairs: each of its texts is held against a few others, and only where classes
still differ after that, against further ones, until no candidates of different
classes are left unchecked. Two texts whose sizes or parity maps differ too much
need no such check, nor do texts of buckets with long texts that have too little in
common with all other classes to be similar to any of their texts. Every link is
verified by multiset overlap before it joins two classes.

Joins are hinted as merge joins: labels and buckets grow with the texts, and many
joins follow one another, so broadcasts of them would fill the driver.

Null texts and texts without a word are in a class of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.bag_minhash import band_keys, shingle_bags, signatures
from tradelens.llm.components import connected_components
from tradelens.llm.kept import release
from tradelens.llm.textblocks import TextBlock, mix, text_blocks
from tradelens.session import ensure_checkpoint_dir

SIMILARITY = 0.8
#: Texts of similarity 0.8 share a band of four slots with a probability above 0.999.
BANDS, ROWS = 16, 4
#: Texts of a bucket that its others are held against in the first pass. Each pass merges most classes, so later ones take many more.
FIRST_TURNS = 4
#: 64-bit numbers in a parity map, and shingles of a text that fills it so much that it tells little.
MAP_SIZE, LONG_TEXT = 16, 1500


def _lists(column: pa.Array, values: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """A list column from functions that return all values of a block and their number in each text."""
    parts = [values(block) for block in text_blocks(column)]
    if not parts:
        return pa.array([], pa.list_(kind))
    sizes = np.concatenate([n for _, n in parts])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(np.concatenate([v for v, _ in parts]), kind))


def text_bands(text: Column) -> Column:
    """Band keys of a text's signature; none for a text without words."""

    def of_block(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        doc, value, weight = shingle_bags(block)
        keys = band_keys(signatures(doc, value, weight, block.count, BANDS * ROWS), ROWS)
        filled = np.bincount(doc, minlength=block.count) > 0
        return keys[filled].ravel().view(np.int64), filled * BANDS

    @F.arrow_udf("array<bigint>")
    def bands(column: pa.Array) -> pa.Array:
        release()
        return _lists(column, of_block, pa.int64())

    return bands(text)


def text_shingles(text: Column) -> Column:
    """A text's bag of shingles as a set of 32-bit numbers: the k-th occurrence of a shingle is an element."""

    def of_block(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        doc, value, weight = shingle_bags(block)
        element = np.repeat(np.arange(len(doc)), weight)
        k = np.arange(len(element)) - np.repeat(np.cumsum(weight) - weight, weight)
        bits = mix(value[element] + mix(k.astype(np.uint64))) >> np.uint64(32)
        return bits.astype(np.uint32).view(np.int32), np.bincount(doc, weight, block.count).astype(np.int64)

    @F.arrow_udf("array<int>")
    def shingles(column: pa.Array) -> pa.Array:
        release()
        return _lists(column, of_block, pa.int32())

    return shingles(text)


def parity_map(bag: Column) -> Column:
    """A map of bits in which every element of a bag flips one; no more bits of two maps differ than elements of the bags."""

    def of_part(column: pa.Array) -> np.ndarray:
        element = column.flatten().to_numpy().view(np.uint32) % (64 * MAP_SIZE)
        first = np.repeat(np.arange(len(column)) * 64 * MAP_SIZE, column.value_lengths().to_numpy())
        return np.packbits(np.bincount(first + element, minlength=len(column) * 64 * MAP_SIZE) & 1).view(np.int64)

    @F.arrow_udf("array<bigint>")
    def maps(column: pa.Array) -> pa.Array:
        parts = [of_part(column.slice(k, 500)) for k in range(0, len(column), 500)]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * MAP_SIZE, pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int64), *parts])))

    return maps(bag)


def text_key(text: Column) -> Column:
    """Equal for equal texts only."""
    return F.unhex(F.md5(text))


def _similar(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of keys whose bags overlap enough."""
    both = (pairs.hint("merge").join(bags.select(F.col("key").alias("a"), F.col("bag").alias("bag_a")), "a")
            .hint("merge").join(bags.select(F.col("key").alias("b"), F.col("bag").alias("bag_b")), "b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return both.where(shared >= similarity * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b")


def duplicate_labels(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, label) of every text with a near duplicate; ``label`` is the class's smallest key."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").where("key is not null")
    bands = (texts.select("key", text_bands(F.col("text")).alias("bands")).groupBy("key").agg(F.first("bands").alias("bands"))
             .select("key", F.explode("bands").alias("band")).checkpoint())
    buckets = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # A text's turn is spread evenly over its bucket's size, alike in all buckets, so that these choose the same texts.
    turn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30) * F.col("size")
    left = bands.hint("merge").join(buckets, "band").select("band", "key", turn.alias("turn")).checkpoint()
    bags = (texts.select("key", text_shingles(F.col("text")).alias("bag")).groupBy("key").agg(F.first("bag").alias("bag"))
            .hint("merge").join(left.select("key").distinct(), "key", "left_semi").withColumn("bits", parity_map(F.col("bag"))).checkpoint())
    pairs = _unchecked_pairs(left.withColumn("label", F.col("key")), bags, FIRST_TURNS, similarity)
    labels = connected_components(_similar(pairs, bags, similarity))
    return _close_buckets(left.where(F.col("turn") >= FIRST_TURNS), labels, bags, similarity)


def _between_classes(links: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between the labels of linked keys, so that few are left however large the classes."""
    label = members.select("key", "label").distinct()
    return (links.hint("merge").join(label.select(F.col("key").alias("a"), F.col("label").alias("label_a")), "a")
            .hint("merge").join(label.select(F.col("key").alias("b"), F.col("label").alias("label_b")), "b")
            .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct())


def _relabelled(labels: DataFrame, merged: DataFrame, members: DataFrame) -> DataFrame:
    """``labels`` after classes have merged; members that had no duplicate before get a row."""
    alone = members.where("key = label").select("key", "label").distinct().hint("merge").join(labels, "key", "left_anti")
    merged = merged.select(F.col("key").alias("label"), F.col("label").alias("least"))
    return (labels.hint("merge").join(merged, "label", "left").select("key", F.coalesce("least", "label").alias("label"))
            .union(alone.hint("merge").join(merged, "label").select("key", F.col("least").alias("label"))))


def _mixed(left: DataFrame) -> DataFrame:
    """Rows of buckets that hold texts of several classes."""
    mixed = left.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return left.hint("merge").join(mixed.select("band"), "band", "left_semi")


def _within_reach(left: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Rows (band, key, label) of ``left`` whose text may be similar to one of another class in its bucket.

    A text shares no more with texts of other classes than those of its shingles
    that any of them has. If that is too little even for the shortest text of its
    bucket, none of them is similar to it.
    """
    labels = left.select("key", "label").distinct()
    shingles = bags.hint("merge").join(labels, "key").select(
        F.xxhash64("key").alias("text"), F.xxhash64("label").alias("class"), F.explode("bag").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    shared = shingles.hint("merge").join(common, "shingle", "left_semi").groupBy("text").agg(F.count("*").alias("shared"))
    sized = left.hint("merge").join(bags.select("key", F.size("bag").alias("n"), F.xxhash64("key").alias("text")), "key")
    shortest = sized.groupBy("band").agg(F.min("n").alias("least"))
    # Of n and m shingles with c in common, c / (n + m - c) is the similarity; c is at most the shorter text.
    reach = F.col("shared") * (1 + similarity) >= similarity * (F.col("n") + F.greatest("least", similarity * F.col("n"))) - 1e-6
    return (sized.hint("merge").join(shared, "text").hint("merge").join(shortest, "band").where(reach)
            .select(*left.columns))


def _unchecked_pairs(left: DataFrame, bags: DataFrame, until: float, similarity: float) -> DataFrame:
    """Pairs (a, b) of one bucket and different classes that may be similar, one of them with a turn before ``until``.

    ``bags`` has key, bag and its parity map ``bits``.
    """
    mapped = left.hint("merge").join(bags.select("key", F.size("bag").alias("n"), "bits"), "key")
    asking = mapped.where(F.col("turn") < until).select(
        "band", *(F.col(name).alias(f"other_{name}") for name in ("key", "label", "n", "bits")))
    differ = reduce(add, (F.bit_count(F.get("bits", F.lit(k)).bitwiseXOR(F.get("other_bits", F.lit(k)))) for k in range(MAP_SIZE)))
    # Of n + m elements, (1 - similarity) / (1 + similarity) at most may be in one bag only.
    near = ((F.least("n", "other_n") >= similarity * F.greatest("n", "other_n") - 1e-6)
            & (differ * (1 + similarity) <= (1 - similarity) * (F.col("n") + F.col("other_n")) + 1e-6))
    return (mapped.hint("merge").join(asking, "band").where((F.col("label") != F.col("other_label")) & near)
            .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct())


def _close_buckets(left: DataFrame, labels: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Compare texts of one bucket until none of different classes is left unchecked.

    In each pass the texts whose turn it is are held against all of their bucket
    that are of another class and have not had their turn. Then they leave, and
    so does every bucket whose remaining texts are of one class. Parity maps tell
    little about long texts, so in their buckets texts out of reach of all other
    classes leave before.
    """
    until, long_texts = FIRST_TURNS, bags.where(F.size("bag") > LONG_TEXT).select("key")
    while True:
        until = 2 * until**2
        left = _mixed(left.hint("merge").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))).checkpoint()
        if left.isEmpty():
            return labels
        long = left.hint("merge").join(long_texts, "key", "left_semi").select("band").distinct().checkpoint()
        if not long.isEmpty():
            near = _within_reach(left.hint("merge").join(long, "band", "left_semi"), bags, similarity)
            left = left.hint("merge").join(long, "band", "left_anti").union(near).checkpoint()
        merged = connected_components(_between_classes(_similar(_unchecked_pairs(left, bags, until, similarity), bags, similarity), left))
        labels = _relabelled(labels, merged, left).checkpoint()
        left = left.where(F.col("turn") >= until).select("band", "key", "turn")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for each row; ``class_id`` is the smallest doc_id of its class.

    It is null if no row of the class has a doc_id. Repeated rows are copies.
    """
    labels = duplicate_labels(docs, similarity)
    words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    rows = docs.select("doc_id", F.when(words, text_key(F.col("text"))).alias("key"))
    classed = rows.hint("merge").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    least = classed.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return classed.hint("merge").join(least, "label", "left").select(
        "doc_id", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class; rows without words all stay.

    Of exact copies the one with the smallest doc_id stays. Columns are as in ``docs``.
    """
    labels = duplicate_labels(docs, similarity)
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    firsts = (docs.where(worded).select(text_key(F.col("text")).alias("key"), row.alias("row"))
              .groupBy("key").agg(F.min_by("row", F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))).alias("row")))
    later = labels.where("key != label").select("key")
    return firsts.hint("merge").join(later, "key", "left_anti").select("row.*").unionByName(docs.where(~worded))
