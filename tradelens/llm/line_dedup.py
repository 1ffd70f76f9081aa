"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

An exact set-similarity join over the distinct lines, in DataFrame functions
alone. A line is the set of its words. Words are ordered from rare to frequent;
two lines of Jaccard similarity ``t`` must then share one of the first
``n - ceil(t * n) + 1`` words of each (prefix filter), have lengths within a
factor ``t`` (length filter) and enough words left after the shared one
(positional filter). Each line also carries a parity map, a wider one for more words:
every word flips one bit, so no more bits of two maps differ than words of the lines.
What passes all of this is verified on the whole sets.

Many variants of one line are not paired with each other: each line is first held
against the one before it among those with the same rare word, for a few of its rare
words that variants are likely to choose too. Only lines for which this finds nothing
look for earlier ones among all others; both sides of that join are one shuffle.

Lines are ordered by doc_id, nulls last, then by text (where doc_ids repeat) and
place in it. A line goes if an equal or similar line comes before it, kept or
not. Lines of fewer than ``least_words`` different words go only if an equal one
comes before them. Lines without a word stay, as do null texts.
Rows that repeat in doc_id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIMILARITY = 0.8
LEAST_WORDS = 3
#: Counters that word frequencies are gathered in; words that share one count together.
COUNTERS = 1 << 15
#: Lines of so many words have a parity map of 128 bits instead of 64.
LONG_LINE = 64
#: Lines of so many words have one of 256 bits.
VERY_LONG_LINE = 160
#: Prefix words by which a line is first held against its neighbour.
SAMPLED_WORDS = 2
_SPACE = r"[\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``key`` and ``check`` identify its text, ``place`` orders lines and names their document."""
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    return (docs.select(name.alias("doc"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select(F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"),
                    F.struct("doc.*", "number").alias("place"), "line"))


def word_classes(docs: DataFrame) -> Column:
    """Frequency class of every word counter, as a constant array of fixed size."""
    words = docs.select(F.explode(F.split("text", _SPACE)).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).alias("counter")).count().toArrow()
    classes = [0] * COUNTERS
    for counter, n in zip(counts["counter"].to_pylist(), counts["count"].to_pylist(), strict=True):
        classes[counter] = n.bit_length()
    return F.split(F.lit(" ".join(map(str, classes))), " ").cast("array<bigint>")


def _parity(words: Column) -> Column:
    """A 64-bit map in which every word flips the bit that its last six bits name."""
    def flip(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), word))

    return F.aggregate(words, F.lit(0).cast("bigint"), flip)


def distinct_lines(docs: DataFrame) -> DataFrame:
    """One row per different line: ``key``, ``check``, first ``place`` and ``words`` as numbers, rare ones first."""
    classes = word_classes(docs)

    def rank(word: Column) -> Column:
        hashed = F.xxhash64(word)
        frequency = F.get(classes, hashed.bitwiseAND(COUNTERS - 1).cast("int"))
        rarity = F.shiftleft(frequency, 6) + (63 - F.least(F.octet_length(word), F.lit(63)))
        return F.shiftleft(rarity, 48).bitwiseOR(F.shiftrightunsigned(hashed, 16))

    ranks = F.sort_array(F.array_distinct(F.transform(F.array_remove(F.split("line", _SPACE), ""), rank)))
    words = F.transform(ranks, lambda r: F.hash(r))
    return (_lines(docs).select("key", F.struct("place", "check", words.alias("words")).alias("first"))
            .groupBy("key").agg(F.min("first").alias("first")).select("key", "first.*"))


def prefix_words(lines: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS,
                 sampled: int | None = None) -> DataFrame:
    """One row per line and prefix word, with what the filters need; with ``sampled``, for so many words of smallest number.

    Most of what is shuffled are these rows, so small numbers share the column ``at``: from the top, the word (32 bits),
    the line's number of words (23), the word's place among them (8) and whether the line ``seeks`` others. Numbers too
    large for their bits are lowered, which only lets more pairs pass.
    """
    n = F.size("words")
    prefix = F.slice("words", F.lit(1), n - F.ceil(similarity * n).cast("int") + 1)

    def part(least: int, mask: int, value: int) -> Column:
        """Map of the words with such bits alone, for lines of at least so many words."""
        own = F.filter("words", lambda w: w.bitwiseAND(mask) == value)
        return F.when(n >= least, _parity(own)).otherwise(0)

    seeks = F.col("seeks").cast("bigint") if "seeks" in lines.columns else F.lit(0).cast("bigint")
    size = F.shiftleft(F.least(n, F.lit((1 << 23) - 1)).cast("bigint"), 9)
    mapped = lines.where(n >= least_words).select(
        part(LONG_LINE, 64, 64).alias("odd"), part(VERY_LONG_LINE, 192, 128).alias("third"), part(VERY_LONG_LINE, 192, 192).alias("fourth"),
        "key", _parity(F.col("words")).alias("bits"), size.bitwiseOR(seeks).alias("size"),
        F.col("place.doc_id").alias("doc_id"), prefix.alias("prefix"))
    if sampled:
        mapped = mapped.withColumn("most", F.element_at(F.array_sort("prefix"), F.least(F.size("prefix"), F.lit(sampled))))
    rows = mapped.select("*", F.posexplode("prefix").alias("i", "word")).where("word <= most" if sampled else "word is not null")
    at = (F.shiftleft(F.col("word").cast("bigint"), 32).bitwiseOR(F.col("size"))
          .bitwiseOR(F.shiftleft(F.least("i", F.lit(255)).cast("bigint"), 1)))
    return rows.select("odd", "third", "fourth", "key", "bits", at.alias("at"), "doc_id")


def _word(at: Column) -> Column:
    return F.shiftright(at, 32)


def _passes(x: dict[str, Column], y: dict[str, Column], similarity: float) -> Column:
    """Whether two lines with a common prefix word can still reach the similarity."""
    n, m = (F.shiftright(line["at"], 9).bitwiseAND((1 << 23) - 1) for line in (x, y))
    i, j = (F.shiftright(line["at"], 1).bitwiseAND(255) for line in (x, y))
    bits, odd, third, fourth = (x[k].bitwiseXOR(y[k]) for k in ("bits", "odd", "third", "fourth"))
    even, shorter = bits.bitwiseXOR(odd), F.least(n, m)
    differ = (F.when(shorter < LONG_LINE, F.bit_count(bits))
              .when(shorter < VERY_LONG_LINE, F.bit_count(odd) + F.bit_count(even))
              .otherwise(F.bit_count(even.bitwiseXOR(third)) + F.bit_count(odd.bitwiseXOR(fourth))
                         + F.bit_count(third) + F.bit_count(fourth)))
    left = F.least(n - i, m - j) * (1 + similarity) >= similarity * (n + m) - 1e-9
    return ((shorter >= similarity * F.greatest(n, m)) & left
            & (differ * (1 + similarity) <= (1 - similarity) * (n + m) + 1e-9))


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``key`` of the later line of each pair (key, other) that is similar enough."""
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()
    side = lambda name, words, place: lines.select(F.col("key").alias(name), F.col("words").alias(words), F.col("place").alias(place))
    both = pairs.join(side("a", "x", "p"), "a").join(side("b", "y", "q"), "b")
    shared = F.size(F.array_intersect("x", "y")) * (1 + similarity)
    return (both.where(shared >= similarity * (F.size("x") + F.size("y")) - 1e-9)
            .select(F.when(F.col("p") < F.col("q"), F.col("b")).otherwise(F.col("a")).alias("key")).distinct())


def later_lines(lines: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``key`` of every line with a similar line before it, in order of ``place``."""
    fields = ("odd", "third", "fourth", "key", "bits", "at", "doc_id")
    order = Window.partitionBy(_word(F.col("at"))).orderBy(F.col("doc_id").asc_nulls_last(), "key")
    near = _passes({k: F.col(k) for k in fields}, {k: F.col(f"before_{k}") for k in fields}, similarity)
    held = (prefix_words(lines, similarity, least_words, SAMPLED_WORDS)
            .withColumns({f"before_{k}": F.lag(k).over(order) for k in fields}).where(near))
    found = _verified(held.select("key", F.col("before_key").alias("other")), lines, similarity)

    # Found lines seek no other, but stay to be found. Both sides read the same columns, so that they are one shuffle.
    marked = lines.join(found.withColumn("found", F.lit(True)), "key", "left").withColumn("seeks", F.col("found").isNull()).drop("found")
    rows = prefix_words(marked, similarity, least_words)
    x, y = ({k: F.col(f"{side}.{k}") for k in fields} for side in ("x", "y"))

    def after(one: dict[str, Column], other: dict[str, Column]) -> Column:
        return (one["at"].bitwiseAND(1) == 1) & (one["doc_id"].isNull() | (other["doc_id"] <= one["doc_id"]))

    pairs = (rows.alias("x").join(rows.alias("y"), (_word(x["at"]) == _word(y["at"])) & (x["key"] < y["key"])
                                  & (after(x, y) | after(y, x)) & _passes(x, y, similarity))
             .select(x["key"], y["key"].alias("other")))
    return found.union(_verified(pairs, lines, similarity)).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text, lines): the numbers, from 0, of the lines to remove; ``text`` is the text's hash."""
    lines = distinct_lines(docs)
    later = later_lines(lines, similarity, least_words).withColumn("similar", F.lit(True))
    judged = lines.select("key", F.col("check").alias("same"), F.col("place").alias("first")).join(later, "key", "left")
    gone = (_lines(docs).select("key", "check", "place").join(judged, "key")
            .where((F.col("check") == F.col("same")) & (F.col("similar") | (F.col("place") != F.col("first")))))
    return gone.groupBy("place.doc_id", "place.text").agg(F.sort_array(F.collect_set("place.number")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without repeated lines; a document that loses its every word goes too. Columns stay."""
    gone = repeated_lines(docs, similarity, least_words).select(
        F.col("doc_id").alias("_doc"), F.col("text").alias("_text"), F.col("lines").alias("_lines"))
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_lines", k)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept)
    return (joined.withColumn("text", text).where(F.col("_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(F.col(f"`{name}`") for name in docs.columns)))
