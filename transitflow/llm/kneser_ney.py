"""Interpolated modified Kneser-Ney smoothing over runs of bytes, with counts in shards.

The longest contexts count how often a byte followed. Shorter ones count in how
many different longer contexts it did, so what always follows one and the same
context says little elsewhere. Each context gives up a discount that depends on
the count, and spends it on the next shorter context.

Runs that share the two nearest context bytes are worked on together by one
task. What lies above, at most 65,536 pairs of a byte and the one before it, and
the discounts are the only parts that all tasks share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.ctw import SHARD_DEPTH, in_shards, whole_shards


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    # Every context keeps something to spend, whatever its counts.
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def frequencies(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(n[n < 5].astype(np.int64), minlength=5)[1:5]


@dataclass
class Order:
    """Counts for the contexts of one depth: ``pairs`` of a context and the byte after it, in ascending order."""

    pairs: np.ndarray
    n: np.ndarray

    def shorter(self) -> Order:
        """In how many contexts of this depth each pair with a context one byte shorter occurs."""
        return Order(*np.unique(self.pairs >> 16 << 8 | self.pairs & 255, return_counts=True))

    def smoothed(self, runs: np.ndarray, shift: int, below: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each run, given those in the next shorter context; ``taken`` are the discounts."""
        contexts, first = np.unique(self.pairs >> 8, return_index=True)
        if not len(contexts):
            return below
        off = np.minimum(taken[np.minimum(self.n, 3).astype(int)], self.n)
        total, spent = np.add.reduceat(self.n, first), np.add.reduceat(off, first)
        context = runs >> shift
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        pair = np.minimum(np.searchsorted(self.pairs, context << 8 | runs & 255), len(self.pairs) - 1)
        kept = np.where(self.pairs[pair] == context << 8 | runs & 255, (self.n - off)[pair], 0.0)
        return np.where(contexts[at] == context, (kept + spent[at] * below) / total[at], below)


def _orders(runs: np.ndarray, n: np.ndarray, depth: int) -> list[Order]:
    """Counts from the shortest contexts of a shard to the full ones."""
    found = [Order(runs[n > 0], n[n > 0])]
    while len(found) <= depth - SHARD_DEPTH:
        found.append(found[-1].shorter())
    return found[::-1]


def run_scores(runs: DataFrame, models: Sequence[str], depth: int) -> DataFrame:
    """``(run, uses, values)`` for every run of ``depth + 1`` bytes: the log2 probability of its last byte after the others.

    ``runs`` has ``run``, ``uses`` (occurrences in all texts) and one column of
    counts for each of ``models``, which ``values`` follows in order.
    """
    sharded = in_shards(runs.select("run", "uses", *models), depth)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs with one context byte (depth 1), and of each greater depth how many counts are 1 to 4."""
        for part in whole_shards(batches, depth):
            for m, model in enumerate(models):
                orders = _orders(part["run"], part[model], depth)
                top = orders[0].shorter()
                rows = [(1, top.pairs, top.n)] + [(d, np.arange(1, 5), frequencies(o.n)) for d, o in enumerate(orders, SHARD_DEPTH)]
                for d, key, n in rows:
                    columns = [np.full(len(key), m), np.full(len(key), d), key, n]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["model", "depth", "key", "n"])

    sums = sharded.mapInArrow(summarise, "model long, depth long, key long, n long").groupBy("model", "depth", "key").agg(F.sum("n").alias("n"))
    rows = np.array(sums.orderBy("model", "depth", "key").collect(), dtype=np.int64).reshape(-1, 4)
    shared = []
    for m in range(len(models)):
        of = {d: rows[(rows[:, 0] == m) & (rows[:, 1] == d)] for d in range(1, depth + 1)}
        one_byte = Order(of[1][:, 2], of[1][:, 3])
        above = [one_byte.shorter(), one_byte]
        taken = [discounts(*frequencies(o.n)) for o in above] + [discounts(*(of[d][:, 3] if len(of[d]) else [0] * 4)) for d in range(SHARD_DEPTH, depth + 1)]
        shared.append((above, taken))
    shared = runs.sparkSession.sparkContext.broadcast(shared)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_shards(batches, depth):
            values = np.empty((len(part["run"]), len(models)))
            for m, (model, (above, taken)) in enumerate(zip(models, shared.value)):
                p = np.full(len(values), 1 / 256)
                for d, order in enumerate([*above, *_orders(part["run"], part[model], depth)]):
                    p = order.smoothed(part["run"], 8 * (depth + 1 - d), p, taken[d])
                values[:, m] = np.log2(p)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(models)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(part["run"]), pa.array(part["uses"]), lists], names=["run", "uses", "values"])

    return sharded.mapInArrow(score, "run long, uses long, values array<double>")
