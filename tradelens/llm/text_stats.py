"""Counts over whole texts that quality rules and quality models share."""

from __future__ import annotations

import numpy as np

from tradelens.llm.textblocks import WHITE_SPACE, Spans, TextBlock, repeated, word_windows

#: Characters that mark-up, tables and templates leave behind.
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 8


def base_counts(block: TextBlock, words: Spans, lines: Spans) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines and repeated words.

    A repeated line has a word and equals an earlier line. A repeated word lies
    in a window of eight words that occurs at least twice, first one included.
    """
    n = block.count
    leading = (block.data & 0xC0) != 0x80
    filled = np.zeros(len(lines.starts), bool)
    filled[np.searchsorted(lines.starts, words.starts, side="right") - 1] = True
    again = repeated(lines.doc[filled], lines.hash[filled], later_only=True)
    first, window = word_windows(words, REPEAT_WINDOW)
    first = first[repeated(words.doc[first], window)]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": np.bincount(words.doc, minlength=n),
        "word_chars": block.per_doc(leading & ~WHITE_SPACE[block.data]),
        "n_symbols": block.per_doc(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(lines.doc[filled][again], minlength=n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def stutter(words: Spans) -> np.ndarray:
    """Flag each word, from the second on, that equals the word before it in its text."""
    return (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
