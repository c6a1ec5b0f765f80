"""Words of text batches as 64-bit hashes.

A word is a run of bytes without white space (space, tab, line breaks, vertical
tab, form feed), after A-Z are lower-cased. Two of a billion different words
share a hash with a chance of about 3%.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from transitflow.llm.context_tree import BLOCK, END, TextStream

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E), END]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled one to one, so that every bit depends on all bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(
        np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n - 1, x, dtype=np.uint64))])
        for x in (_ODD, pow(_ODD, -1, 1 << 64))
    )


def word_hashes(stream: TextStream) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start, with the total at the end."""
    space = np.concatenate([[True], _SPACE[stream.symbols]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = turns[::2], turns[1::2]
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK, "right")))
        span = int(ends[j - 1] - a)
        up, down = _powers(max(BLOCK, 1 << span.bit_length()))
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(_BYTES[stream.symbols[a : a + span]] * up[:span], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mixed(out), np.append(np.searchsorted(starts, stream.starts), len(starts))


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words; 0 for a text without words."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    return np.bincount(text, weights=values, minlength=len(firsts) - 1)
