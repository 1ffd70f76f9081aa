"""Line-first cleaning of texts by punctuation, navigation and boilerplate rules.

Every line is judged by itself and failing lines are removed; a text that
loses too many of its words, or whose base counts are out of range, is
rejected. Whole texts are read, in one pass over the table without a shuffle.

A line without a word is neither judged nor counted and stays. A text without
words (null or empty too) fails the base rules. Extra columns pass through.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.text_stats import base_counts, stutter
from tradelens.llm.textblocks import Spans, TextBlock, repeated, text_blocks

#: Phrases of page furniture: consent banners, menus, legal footers, script notices.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "forgot your password", "lorem ipsum", "privacy policy", "read more", "share this", "sign in", "sign up",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use", "use of cookies",
)

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "base_failed:boolean,kept:boolean,n_failed_lines:bigint,failed_words:bigint,clean_text:string>")


@dataclass(frozen=True)
class LineRules:
    """Limits per line, as shares of its words or letters, and per text."""

    most_marks: float = 0.3
    most_separators: float = 0.25
    most_capitals: float = 0.7
    most_stutter: float = 0.5
    boilerplate_words: int = 25
    least_words: int = 20
    most_repeated: float = 0.3
    most_lost: float = 0.4


def _flags(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode("ascii"), np.uint8))


MARKS, SEPARATORS = _flags("#*$%&<>!?=~^_{}\\"), _flags("|>")
CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _flags("abcdefghijklmnopqrstuvwxyz")
_PHRASES = re.compile(rb"(?<![a-z0-9\x80-\xff])(?:%s)(?![a-z0-9\x80-\xff])" % "|".join(BOILERPLATE).encode("ascii"), re.IGNORECASE)


def phrase_starts(block: TextBlock) -> np.ndarray:
    """Position of each boilerplate phrase; phrases are whole words within one text."""
    apart = np.insert(block.data, block.bounds[1:-1], 10)
    found = np.array([m.start() for m in _PHRASES.finditer(apart)], np.int64)
    return found - (np.searchsorted(block.bounds[1:-1] + np.arange(1, block.count), found, side="right"))


def failed_lines(block: TextBlock, words: Spans, lines: Spans, rules: LineRules) -> tuple[np.ndarray, np.ndarray]:
    """Flag lines that break a rule; the second array holds each line's words.

    Punctuation: runs of marks, or capitals throughout. Navigation: words set
    apart by bars. Boilerplate: a word said over and over, or a short line that
    has a phrase of page furniture or equals an earlier line of its text.
    """
    line_of_word = np.searchsorted(lines.starts, words.starts, side="right") - 1
    n_words = np.bincount(line_of_word, minlength=len(lines.starts))
    in_line = lambda flags: block.per_span(flags[block.data], lines)
    capitals, small = in_line(CAPITALS), in_line(SMALL)
    failed = (in_line(MARKS) > rules.most_marks * n_words)
    failed |= in_line(SEPARATORS) > rules.most_separators * n_words
    failed |= (capitals > rules.most_capitals * (capitals + small)) & (n_words >= 5)
    stuttered = np.bincount(line_of_word[1:][stutter(words)], minlength=len(failed))
    failed |= (stuttered > rules.most_stutter * n_words) & (n_words >= 5)
    furniture = np.zeros(len(failed), bool)
    furniture[np.searchsorted(lines.starts, phrase_starts(block), side="right") - 1] = True
    furniture[repeated(lines.doc, lines.hash, later_only=True)] = True
    failed |= furniture & (n_words <= rules.boilerplate_words)
    return failed & (n_words > 0), n_words


def _clean(block: TextBlock, lines: Spans, failed: np.ndarray) -> list[str]:
    """Texts without their failed lines; untouched texts are copied whole."""
    content = block.data.tobytes()
    first = np.searchsorted(lines.doc, np.arange(block.count + 1))
    touched = np.bincount(lines.doc[failed], minlength=block.count) > 0
    texts = []
    for i in range(block.count):
        if touched[i]:
            own = [k for k in range(first[i], first[i + 1]) if not failed[k]]
            texts.append(b"\n".join(content[lines.starts[k]:lines.ends[k]] for k in own).decode())
        else:
            texts.append(content[block.bounds[i]:block.bounds[i + 1]].decode())
    return texts


def line_quality(text: Column, rules: LineRules = LineRules(), with_text: bool = True) -> Column:
    """Counts, verdict and cleaned text of each text, as one struct column.

    ``with_text=False`` leaves ``clean_text`` null, for callers that only filter.
    """

    @F.arrow_udf(RESULT)
    def judge(column: pa.Array) -> pa.Array:
        parts: dict[str, list] = {name: [] for name in [
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_failed_lines", "failed_words"]}
        texts: list[str | None] = []
        for block in text_blocks(column):
            words, lines = block.words(), block.lines()
            counts = base_counts(block, words, lines)
            failed, line_words = failed_lines(block, words, lines, rules)
            lost = np.bincount(lines.doc[failed], line_words[failed], block.count).astype(np.int64)
            n = counts["n_words"]
            base = (n < rules.least_words) | (counts["n_repeat_words"] > rules.most_repeated * n)
            counts |= {"base_failed": base, "kept": ~base & (lost <= rules.most_lost * n), "failed_words": lost,
                       "n_failed_lines": np.bincount(lines.doc[failed], minlength=block.count)}
            for name, values in counts.items():
                parts[name].append(values)
            texts += _clean(block, lines, failed) if with_text else [None] * block.count
        arrays = [pa.array(np.concatenate(v) if v else np.empty(0, bool if k in ("base_failed", "kept") else np.int64))
                  for k, v in parts.items()]
        return pa.StructArray.from_arrays([*arrays, pa.array(texts, pa.string())], [*parts, "clean_text"])

    return judge(text)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Kept documents with their failed lines removed from ``text``; other columns as they are."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    judged = docs.select(row, line_quality(F.col("text"), rules).alias("quality")).where("quality.kept")
    return judged.select(*(F.col("quality.clean_text").alias(name) if name == "text" else F.col(f"row.`{name}`").alias(name)
                           for name in docs.columns))
