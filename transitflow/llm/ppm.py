"""Prediction by partial matching with frozen statistics."""

from __future__ import annotations

import numpy as np

from transitflow.llm.context_tree import ContextTree


def matched_tables(tree: ContextTree, counts: list[np.ndarray]) -> list[np.ndarray]:
    """Log2 probability of each symbol in each context of ``tree``, under ``counts``.

    A symbol seen in a context gets its share there. Any other symbol costs
    the escape, whose share is the number of different symbols seen, and then
    its probability in the next shorter context among the symbols not yet
    ruled out. A context without counts passes straight to the shorter one.
    """
    shorter = np.full((1, tree.alphabet.size), 1 / tree.alphabet.size)
    tables = []
    for d, seen in enumerate(counts):
        seen = seen.astype(float)
        below = shorter[tree.parent[d]] if d else shorter
        kinds, total = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
        unseen = np.where(seen > 0, 0, below)
        left = unseen.sum(axis=1, keepdims=True)
        # With every symbol seen there is nothing to escape to.
        escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
        p = (1 - escape) * seen / np.maximum(total, 1) + escape * unseen / np.where(left > 0, left, 1)
        shorter = np.where(total > 0, p, below)
        tables.append(np.log2(shorter).astype(np.float32))
    return tables
