"""Weighted MinHash signatures of word shingles (BagMinHash) in numpy.

A text is a bag of shingles, each with its number of occurrences as weight.
Weights are discretised at the integers, and a shingle owns one Poisson process
for each of the levels [0, 1), [1, 2), [2, 4), [4, 8) ... A point of a process
falls on a random slot of the signature and at a random height; it counts for
texts whose weight exceeds that height, and every slot keeps its earliest point.
Two texts agree in a slot with a probability equal to their weighted Jaccard
similarity. Points are drawn in order of time and a process ends once it is
later than all slots of its text, so most shingles cost a single draw.
"""

from __future__ import annotations

import numpy as np

from tradelens.llm.textblocks import TextBlock, mix, word_windows

SHINGLE = 5


def shingle_bags(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of every distinct shingle, in order of text.

    Words are compared without regard to ASCII case. A text of fewer than five
    words is one shingle of all its words; a text without words has none.
    """
    words = block.words(fold=True)
    first, value = word_windows(words, SHINGLE)
    doc = words.doc[first]
    n = np.bincount(words.doc, minlength=block.count)
    brief = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(brief):
        begin, whole = np.searchsorted(words.doc, brief), n[brief].astype(np.uint64)
        for k in range(SHINGLE - 1):
            more = k < n[brief]
            whole[more] = mix(whole[more] + words.hash[begin[more] + k])
        doc, value = np.concatenate([doc, brief]), np.concatenate([value, whole])
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    start = np.flatnonzero(new)
    return doc[start], value[start], np.diff(np.append(start, len(doc)))


def signatures(doc: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Earliest point in each slot, (texts, slots); infinite for a text without shingles."""
    least = np.full(texts * slots, np.inf)
    latest = np.full(texts, np.inf)
    levels, low, width = [], 0, 1
    element = np.arange(len(doc))
    while len(element):
        levels.append((element, np.full(len(element), low), np.full(len(element), width)))
        low, width = low + width, max(1, low + width)
        element = element[weight[element] > low]
    if not levels:
        return least.reshape(texts, slots)
    element, low, width = (np.concatenate(part) for part in zip(*levels, strict=True))
    key = mix(value[element] + mix(low.astype(np.uint64)))
    at, height, time = doc[element], weight[element] - low, np.zeros(len(element))
    while len(key):
        key = mix(key + np.uint64(0x632BE59BD9B4E019))
        time = time - np.log(((key >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
        early = time < latest[at]
        key, at, height, width, time = key[early], at[early], height[early], width[early], time[early]
        place = mix(key ^ np.uint64(0x2545F4914F6CDD1D))
        slot = (place % np.uint64(slots)).astype(np.int64)
        counts = (place >> np.uint64(40)).astype(float) * 2.0**-24 * width < height
        np.minimum.at(least, (at * slots + slot)[counts], time[counts])
        latest = least.reshape(texts, slots).max(1)
    return least.reshape(texts, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each run of ``rows`` slots, (texts, slots / rows)."""
    bits = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), -1, rows)
    key = np.broadcast_to(mix(np.arange(bits.shape[1], dtype=np.uint64)), bits.shape[:2])
    for k in range(rows):
        key = mix(key + bits[:, :, k])
    return key
