"""Byte grams of texts as numpy integers."""

from __future__ import annotations

import numpy as np

SIZE = 8
ODD, ODDER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def grams(raw: bytes) -> np.ndarray:
    """The eight bytes from every place on, each as one integer."""
    return np.ndarray((len(raw) - SIZE + 1,), np.dtype("<u8"), raw, 0, (1,)) if len(raw) >= SIZE else np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(29))) * ODDER
    return x ^ (x >> np.uint64(32))
