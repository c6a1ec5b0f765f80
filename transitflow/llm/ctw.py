"""Context-tree weighting over binary-decomposed bytes, in shards that each hold whole subtrees.

A byte is eight binary decisions. For every decision, each context of the bytes
before it keeps a Krichevsky-Trofimov estimate of what followed in the training
text. How well a context and its longer ones coded that text gives the weight of
stopping there. A probability mixes the estimates of all contexts from none up
to the full depth; a decision that a context never met is left to shorter ones.

Only decisions that occurred are stored. All runs of bytes that share the two
nearest context bytes are worked on together by one task. What lies above, the
contexts of no and of one byte, has at most 256 * 255 decisions and is the only
part that all tasks share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Context bytes; a run is numbered with the nearest of them first and the byte itself last.
DEPTH = 5
#: Contexts of fewer bytes are shared by all tasks.
SHARD_DEPTH = 2
#: Runs that a task works on at once, unless one shard has more.
CHUNK = 1_000_000

_LOG_HALF = np.log(0.5)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for ``x >= 0.5`` (Stirling's series after eight shifts)."""
    shift = np.zeros(x.shape)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


@dataclass
class Decisions:
    """The ``k``-th decisions of a byte in contexts of one depth: sorted ``nodes`` with their counts.

    A node is numbered by its context and the ``k`` bits decided before.
    ``coded`` is the log probability of the training text under the contexts
    that are longer, ``stop`` the weight of this depth against those.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    coded: np.ndarray | None = None

    def __post_init__(self) -> None:
        own = block_probability(self.zeros, self.ones)
        self.estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        self.weighted = own if self.coded is None else np.logaddexp(_LOG_HALF + own, _LOG_HALF + self.coded)
        self.stop = np.exp(_LOG_HALF + own - self.weighted) if self.coded is not None else np.ones(len(own))

    def above(self, k: int) -> Decisions:
        """The same decisions in contexts that are one byte shorter."""
        nodes, at = np.unique(self.nodes >> (k + 8) << k | self.nodes & ((1 << k) - 1), return_inverse=True)
        return Decisions(nodes, *(np.bincount(at, x, len(nodes)) for x in (self.zeros, self.ones, self.weighted)))


def deepest(runs: np.ndarray, n: np.ndarray, k: int) -> Decisions:
    """The ``k``-th decisions in full contexts, from sorted runs and how often they occurred."""
    nodes = runs >> (8 - k)
    cuts = np.flatnonzero(np.diff(nodes, prepend=-1))
    if not len(cuts):
        return Decisions(nodes, n, n)
    ones = np.add.reduceat(n * (runs >> (7 - k) & 1), cuts)
    return Decisions(nodes[cuts], np.add.reduceat(n, cuts) - ones, ones)


def levels(runs: np.ndarray, n: np.ndarray, k: int) -> list[Decisions]:
    """Decisions from the shortest contexts of a shard to the full ones."""
    found = [deepest(runs[n > 0], n[n > 0].astype(np.float64), k)]
    while len(found) <= DEPTH - SHARD_DEPTH:
        found.append(found[-1].above(k))
    return found[::-1]


def code_lengths(runs: np.ndarray, decisions: list[list[Decisions]]) -> np.ndarray:
    """Log2 probability of the last byte of each run; ``decisions[k]`` lists the ``k``-th ones of all depths from 0."""
    bits = np.zeros(len(runs))
    for k, depths in enumerate(decisions):
        one, mixed, reach = np.full(len(runs), 0.5), np.zeros(len(runs)), np.ones(len(runs))
        decided = (runs & 255) >> (8 - k)
        for depth, found in enumerate(depths):
            node = runs >> 8 * (DEPTH + 1 - depth) << k | decided
            at = np.searchsorted(found.nodes, node)
            known = np.flatnonzero(np.append(found.nodes, -1)[at] == node)
            at = at[known]
            one[known] = mixed[known] + reach[known] * found.estimate[at]
            mixed[known] += reach[known] * found.stop[at] * found.estimate[at]
            reach[known] *= 1 - found.stop[at]
        bits += np.log2(np.where(runs >> (7 - k) & 1, one, 1 - one))
    return bits


def whole_shards(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[dict[str, np.ndarray]]:
    """The columns of whole shards, some together, from batches sorted by run; runs have ``depth`` context bytes."""
    shift = 8 * (depth + 1 - SHARD_DEPTH)
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("run").to_numpy() >> shift
        if held and sum(map(len, held)) > CHUNK:
            last = held[-1].column("run")[-1].as_py() >> shift
            rest = int(np.searchsorted(shard, last, "right"))
            if rest < len(shard):
                yield _columns([*held, batch.slice(0, rest)])
                held, batch = [], batch.slice(rest)
        if len(batch):
            held.append(batch)
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def in_shards(runs: DataFrame, depth: int) -> DataFrame:
    """Rows of ``runs`` such that ``whole_shards`` finds all runs with the same nearest context bytes in one task."""
    return runs.repartition(F.shiftright("run", 8 * (depth + 1 - SHARD_DEPTH))).sortWithinPartitions("run").checkpoint()


def run_scores(runs: DataFrame) -> DataFrame:
    """``(run, uses, bits)`` for every run of ``DEPTH + 1`` bytes: the log2 probability of its last byte after the others.

    ``runs`` has ``run``, ``uses`` (occurrences in all texts) and ``n``, those in
    the texts to learn from.
    """
    sharded = in_shards(runs.select("run", "uses", "n"), DEPTH)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_shards(batches, DEPTH):
            for k in range(8):
                top = levels(part["run"], part["n"], k)[0].above(k)
                columns = [np.full(len(top.nodes), k), top.nodes, top.zeros, top.ones, top.coded]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["k", "node", "zeros", "ones", "coded"])

    sums = sharded.mapInArrow(summarise, "k long, node long, zeros double, ones double, coded double")
    sums = sums.groupBy("k", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "coded")])
    rows = np.array(sums.orderBy("k", "node").collect(), dtype=np.float64).reshape(-1, 5)
    shared = []
    for k in range(8):
        mine = rows[rows[:, 0] == k]
        one_byte = Decisions(mine[:, 1].astype(np.int64), *mine[:, 2:].T)
        shared.append([one_byte.above(k), one_byte])
    shared = runs.sparkSession.sparkContext.broadcast(shared)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_shards(batches, DEPTH):
            decisions = [[*shared.value[k], *levels(part["run"], part["n"], k)] for k in range(8)]
            bits = code_lengths(part["run"], decisions)
            yield pa.RecordBatch.from_arrays([pa.array(part["run"]), pa.array(part["uses"]), pa.array(bits)], names=["run", "uses", "bits"])

    return sharded.mapInArrow(score, "run long, uses long, bits double")
