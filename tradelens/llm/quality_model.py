"""A learned quality score: boosted trees over document statistics.

The model is fitted on the driver from a bounded, seeded sample of labelled
rows (statistics only, never texts) and then scores every whole text where it
lies, without a shuffle. Empty and null texts have statistics of zero and get
a score like any other text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.boosted_trees import TreeModel, fit_trees
from tradelens.llm.quality_rules import CAPITALS, MARKS, SEPARATORS, SMALL
from tradelens.llm.text_stats import base_counts, stutter
from tradelens.llm.textblocks import TextBlock, repeated, text_blocks

DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
STOPS = np.isin(np.arange(256), np.frombuffer(b".,;:", np.uint8))

#: Labelled rows that a model is fitted on, about; more labels are sampled down to this.
LEARN_ROWS = 20_000


def statistics(block: TextBlock) -> np.ndarray:
    """One row of features for each text; shares are taken per word, line or letter."""
    words, lines = block.words(), block.lines()
    c = base_counts(block, words, lines)
    n = np.maximum(c["n_words"], 1)
    per_doc = lambda flags: block.per_doc(flags[block.data])
    capitals, small, length = per_doc(CAPITALS), per_doc(SMALL), np.diff(block.bounds)
    n_lines = np.bincount(lines.doc, minlength=block.count)
    later = repeated(words.doc, words.hash, later_only=True)
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / n, c["n_symbols"] / n, c["n_dup_lines"] / n_lines,
        c["n_repeat_words"] / n, np.bincount(words.doc[later], minlength=block.count) / n,
        np.bincount(words.doc[1:][stutter(words)], minlength=block.count) / n,
        per_doc(MARKS) / n, per_doc(SEPARATORS) / n, per_doc(STOPS) / n, per_doc(DIGITS) / n,
        capitals / np.maximum(capitals + small, 1), c["n_words"] / n_lines, length / n,
    ], 1).astype(float)


def document_statistics(text: Column) -> Column:
    """The features of each text as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array([row for block in text_blocks(column) for row in statistics(block)], pa.list_(pa.float64()))

    return measure(text)


def learn_quality(labelled: DataFrame, docs: DataFrame, rows: int = LEARN_ROWS) -> TreeModel:
    """Fit on ``labelled`` (doc_id, quality) joined to the texts of ``docs``.

    At most about ``rows`` labels are used: a fixed share of doc_ids by hash.
    Null labels are skipped; a doc_id labelled twice counts with its lower label.
    """
    labelled = labelled.where("doc_id is not null and quality is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    # The sample is bounded by ``rows``, so the texts stay where they are.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = found.select("doc_id", "quality", document_statistics(F.col("text")).alias("x")).toArrow()
    if not table.num_rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    x = np.array(table["x"].combine_chunks().flatten()).reshape(table.num_rows, -1)
    return fit_trees(x, np.array(table["quality"]) > 0)


def quality_score(text: Column, model: TreeModel) -> Column:
    """Probability that a text is of good quality, from 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([p for block in text_blocks(column) for p in model.predict(statistics(block))], pa.float64())

    return score(text)
