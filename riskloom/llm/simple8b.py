"""Simple-8b: integers packed into 64-bit words that can be decoded in bulk.

The top four bits of a word select how many values share the other 60 bits,
and so how wide each one is. Selector 0 is an escape for a value of more than
60 bits, which follows in a word of its own. Values come in lists; each list
starts a new word, so any one of them can be decoded alone.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.append(0, 60 // COUNTS[1:])
ESCAPE, WIDEST = 0, len(COUNTS) - 1


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack lists of unsigned integers, given one after the other with their lengths.

    Each word takes as many values as fit. Returns the words (uint64) and the
    number of the first word of each list.
    """
    lengths = np.asarray(lengths, np.int64)
    gap = int(COUNTS.max())  # zeros behind each list, so that its last word never reaches the next list
    begins = (lengths + gap).cumsum() - lengths - gap
    padded = np.zeros(len(values) + gap * (len(lengths) + 1), np.uint64)
    padded[np.arange(len(values)) + np.repeat(np.arange(len(lengths)) * gap, lengths)] = values
    bits = np.frexp(padded.astype(float))[1]
    need = (np.searchsorted(WIDTHS[1:], np.arange(66)) + 1).astype(np.uint8)[bits]  # the least selector wide enough

    selector = np.where(need > WIDEST, ESCAPE, WIDEST).astype(np.uint8)
    most, seen = need.copy(), 1  # the widest need among the next ``seen`` values
    for s in range(WIDEST - 1, 0, -1):
        while seen < COUNTS[s]:
            np.maximum(most[:-seen], need[seen:], out=most[:-seen])
            seen += 1
        np.copyto(selector, s, where=most <= s)

    steps, heads, firsts = COUNTS[selector].astype(np.uint8).tobytes(), [], []
    for at, end in zip(begins.tolist(), (begins + lengths).tolist()):
        firsts.append(len(heads))
        while at < end:
            heads.append(at)
            at += steps[at]
    heads = np.array(heads, np.int64)
    chosen = selector[heads]
    escapes = np.append(0, (chosen == ESCAPE).cumsum())
    place = np.arange(len(heads)) + escapes[:-1]  # an escape takes two words
    words = np.zeros(len(heads) + escapes[-1], np.uint64)
    for s in np.unique(chosen).tolist():
        of = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[place[of] + 1] = padded[heads[of]]
            continue
        packed = np.full(len(of), s << 60, np.uint64)
        for k in range(COUNTS[s]):
            packed |= padded[heads[of] + k] << np.uint64(k * WIDTHS[s])
        words[place[of]] = packed
    return words, np.append(place, len(words))[firsts]


def decode(words: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of all lists, one after the other: all words of a selector are unpacked together."""
    lengths = np.asarray(lengths, np.int64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE).tolist():  # a raw word may look like an escape itself
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 0, COUNTS[np.minimum(selector, WIDEST)])
    of = np.repeat(np.arange(len(lengths)), np.diff(np.append(firsts, len(words))))
    before = counts.cumsum() - counts  # places of a word's first value, padding included
    starts = lengths.cumsum() - lengths
    shift = starts - np.append(before, 0)[firsts]
    out = np.zeros(int(lengths.sum()), np.uint64)
    ends = starts + lengths
    for s in np.unique(selector[~raw]).tolist():
        w = np.flatnonzero((selector == s) & ~raw)
        at = before[w] + shift[of[w]]
        if s == ESCAPE:
            out[at] = words[w + 1]
            continue
        for k in range(COUNTS[s]):
            real = at + k < ends[of[w]]
            out[at[real] + k] = words[w[real]] >> np.uint64(k * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return out
