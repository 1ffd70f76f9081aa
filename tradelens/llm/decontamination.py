"""Find benchmark passages in documents, exactly, in DataFrame functions alone.

An item is cut into windows of ``size`` consecutive words; an item with fewer words is
one window. A document that holds a window holds each of its words, so the rarest one
is enough to find all places where the window can stand (a prefix filter for full
containment). Each place must leave room for the window before and behind that word,
and its words are then compared one by one. Word frequencies only decide which word is
looked up, never what is found.

Windows are broadcast, in blocks of bounded size if there are very many; documents are
never shuffled by word, so frequent words and passages cost no more than their places.
Words are runs of ASCII letters and digits and of all characters beyond ASCII; the case
of A to Z does not matter. Null and empty texts have no words. Rows that repeat in
doc_id and text get the same result each; items without an id mark words but are not listed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Windows that one pass over the documents looks for; each takes a few hundred bytes.
BLOCK_WINDOWS = 200_000
#: Counters that word frequencies are gathered in; words that share one count together.
COUNTERS = 1 << 16
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case; none for a null text."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, _GAP), "")


def _counter(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(COUNTERS - 1)


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every different window of the items: ``window`` (its words) and ``items`` (ids of the items that hold it)."""
    words = items.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(size)).alias("window")).agg(F.collect_set("item_id").alias("items")))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with the word that is rarest in the documents and its ``place`` in the window, from 0.

    Frequencies are those of the words between blanks, which is quick to count and close enough.
    """
    counts = (docs.select(F.explode(F.split(F.lower("text"), " ")).alias("word"))
              .groupBy(_counter(F.col("word")).alias("counter")).count())
    words = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    ranked = words.withColumn("counter", _counter(F.col("word"))).join(counts, "counter", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "word"))
    return (ranked.groupBy("window").agg(rarest.alias("key"), F.first("items").alias("items"))
            .select("window", "items", "key.place", "key.word"))


def window_places(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each place where a window stands in a document: doc_id, ``text`` (its hash), ``start``, ``end`` and ``items``.

    The empty window, whose ``items`` are null, stands at the end of every document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = rarest_words(item_windows(items, size), docs).checkpoint()
    blocks = keyed.count() // BLOCK_WINDOWS + 1
    end_of_text = keyed.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.lit(None).cast(keyed.schema["items"].dataType).alias("items"),
        F.lit(0).alias("place"), F.lit("").alias("word"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text"), text_words(F.col("text")).alias("words"))
    words = texts.select("*", F.posexplode(F.array_append("words", "")).alias("at", "word"))
    start, length = F.col("at") - F.col("place"), F.size("window")

    def places(block: int) -> DataFrame:
        own = keyed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        own = own.unionByName(end_of_text) if block == 0 else own
        return (words.join(F.broadcast(own), "word")
                .where((start >= 0) & (start + length <= F.size("words")))
                .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
                .select("doc_id", "text", start.alias("start"), (start + length).alias("end"), "items"))

    return reduce(DataFrame.unionByName, map(places, range(blocks)))


def _covered(spans: Column) -> Column:
    """Number of words in the union of (start, end) spans."""
    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["n"] + fresh).alias("n"))

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(spans), nothing, add, lambda seen: seen["n"])


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each document its number of words, ``n_hit`` of them inside benchmark passages, and the ``items`` found.

    ``spans`` are the passages as (start, end) in words, from 0; they may overlap.
    """
    last = F.col("items").isNull()
    return (window_places(docs, items, size).groupBy("doc_id", "text")
            .agg(F.max(F.when(last, F.col("end"))).cast("long").alias("n_words"), F.count_if(last).alias("copies"),
                 F.sort_array(F.collect_set(F.when(~last, F.struct("start", "end")))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("doc_id", "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"), "items", "spans",
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))
