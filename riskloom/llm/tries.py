"""Double-array tries over sequences of whole numbers, walked by many readers at once with numpy.

A symbol is two steps, by the upper and the lower half of its code's bits. So a state has few
next states, and they lie close together, however many symbols may follow each other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TRIES = 20  # rounds in which a family looks for free slots among the others


class Trie(NamedTuple):
    """State 0 is the root. From state s, half a code c leads to ``base[s] + c`` if ``check`` there is s."""

    symbols: np.ndarray  # in ascending order
    code: np.ndarray  # of each symbol; frequent ones have low codes
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # of the sequence that ends in a state, 0 if none does

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """The code of each symbol, -1 for one that no sequence has."""
        at = np.minimum(np.searchsorted(self.symbols, symbols), len(self.symbols) - 1)
        return np.where(self.symbols[at] == symbols, self.code[at], -1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next state of every reader, -1 where there is none."""
        bits = half_bits(len(self.symbols))
        between = self.base[states] + (codes >> bits)
        to = self.base[between] + (codes & ((1 << bits) - 1))
        return np.where((codes >= 0) & (self.check[between] == states) & (self.check[to] == between), to, -1)


def half_bits(symbols: int) -> int:
    """Half the bits that tell so many symbols apart."""
    return ((symbols - 1).bit_length() + 1) // 2


def _bases(parent: np.ndarray, code: np.ndarray, nodes: int, span: int) -> np.ndarray:
    """A base for every node so that no two edges (parent, code) share a slot; large families are placed first.

    All families of like size try random bases together; those that meet a taken slot,
    or each other, try again. Families that find no room in some rounds go behind all others, where
    smaller ones then fill their gaps.
    """
    rng, size = np.random.default_rng(1), 4 * nodes + 64
    children = np.bincount(parent, minlength=nodes)
    taken, base = np.zeros(size + span, bool), np.zeros(nodes, np.int64)
    taken[0] = True  # the root's own slot
    for bits in range(int(children.max(initial=0)).bit_length(), 0, -1):
        wait = (children[parent] >> (bits - 1)) == 1
        p, c = parent[wait], code[wait]
        for _ in range(TRIES):
            families = np.unique(p)
            base[families] = rng.integers(0, size, len(families))
            slot = base[p] + c
            _, first = np.unique(slot, return_index=True)
            clash = np.ones(len(slot), bool)
            clash[first] = False
            again = np.zeros(nodes, bool)
            again[p[clash | taken[slot]]] = True
            done = ~again[p]
            taken[slot[done]] = True
            p, c = p[~done], c[~done]
            if not len(p):
                break
        families = np.unique(p)
        base[families] = size + span * np.arange(1, len(families) + 1)
        size += span * (len(families) + 1) if len(families) else 0
        taken = np.append(taken, np.zeros(size + span - len(taken), bool))
        taken[base[p] + c] = True
    return base


def build(sequences: np.ndarray, values: np.ndarray) -> Trie:
    """A trie of the rows of ``sequences``, which are padded with 0; every row has a symbol, and ``values`` aren't 0."""
    symbols, times = np.unique(sequences[sequences != 0], return_counts=True)
    rank = np.empty(len(symbols), np.int32)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(symbols))
    bits = half_bits(len(symbols))
    span = 1 << bits
    node, nodes, parents, codes = np.zeros(len(sequences), np.int64), 1, [], []
    for column in sequences.T:
        on = column != 0
        code = rank[np.searchsorted(symbols, column[on])]
        for half in (code >> bits, code & (span - 1)):
            edges, which = np.unique(node[on] * span + half, return_inverse=True)
            parents.append(edges // span)
            codes.append(edges % span)
            node[on] = nodes + which
            nodes += len(edges)
    parent, code = np.concatenate(parents), np.concatenate(codes)
    base = _bases(parent, code, nodes, span)
    slot = np.concatenate([[0], base[parent] + code])  # nodes are numbered in the order of their edges
    size = int(base.max()) + span + 1
    out = Trie(symbols, rank, np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32))
    out.base[slot] = base
    out.check[slot[1:]] = slot[parent]
    out.value[slot[node]] = values
    return out
