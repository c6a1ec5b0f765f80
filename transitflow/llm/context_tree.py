"""Byte context trees: counts gathered by Spark, conditional costs looked up in NumPy.

Several models score text by the bytes that precede each byte. They share the
parts here:

- ``TextStream`` lays a batch of texts out as one byte array, an end mark after
  each text. Contexts never reach into a neighbouring text.
- ``gram_counts`` counts every run of ``depth + 1`` bytes of all texts with a
  map-side combine, so what is shuffled is distinct runs, not positions.
- ``ContextTree`` holds those counts as one row per context of each depth up to
  ``depth``. A context that never occurred uses the row of its longest suffix
  that did.
- ``Scorer`` turns per-row log probabilities into totals per text.

The tree is held by one process, so its size must not follow the data:
``frequent_contexts`` adds up the runs by context on Spark and loads a given
number of the most frequent contexts, whatever the number of runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks the end of a text and everything before its start; never a byte of UTF-8.
END = 0xFF
#: Positions worked on at once, which bounds the memory of a task.
BLOCK = 1 << 19
#: Distinct runs that a task holds before it adds up equal ones.
MERGED = 3_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class TextStream:
    """The bytes of a batch of texts, each followed by ``END``; null counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
        ends = offsets[1:] - offsets[0] + np.arange(len(texts))
        self.starts = offsets[:-1] - offsets[0] + np.arange(len(texts))
        self.symbols = np.full(len(data) + len(texts), END, dtype=np.uint8)
        inside = np.ones(len(self.symbols), dtype=bool)
        inside[ends] = False
        self.symbols[inside] = _LOWER[data] if lower else data

    def blocks(self) -> Iterator[tuple[int, int]]:
        for a in range(0, len(self.symbols), BLOCK):
            yield a, min(a + BLOCK, len(self.symbols))

    def before(self, a: int, b: int, j: int, code: np.ndarray) -> np.ndarray:
        """Code of the symbol ``j`` places before each position in ``[a, b)``, ``END`` before the text's start."""
        skip = min(max(0, j - a), b - a)
        out = np.full(b - a, code[END], dtype=np.int64)
        out[skip:] = code[self.symbols[a - j + skip : b - j]]
        near = self.starts[np.searchsorted(self.starts, a - j, "right") : np.searchsorted(self.starts, b)]
        for k in range(j):
            at = near + k - a
            out[at[(at >= 0) & (at < b - a)]] = code[END]
        return out

    def context(self, a: int, b: int, depth: int, code: np.ndarray, base: int) -> np.ndarray:
        """Number of the ``depth`` symbols before each position in ``[a, b)``, the nearest as leading digit."""
        out = np.zeros(b - a, dtype=np.int64)
        for j in range(1, depth + 1):
            out *= base
            out += self.before(a, b, j, code)
        return out

    def per_text(self, a: int, b: int, values: np.ndarray, totals: np.ndarray) -> None:
        """Add ``values`` at the positions ``[a, b)`` to the totals of their texts."""
        first = np.searchsorted(self.starts, a, "right") - 1
        last = np.searchsorted(self.starts, b)
        cuts = np.maximum(self.starts[first:last], a) - a
        totals[first:last] += np.add.reduceat(values, cuts, axis=0, dtype=np.float64)


#: Every byte as its own code.
RAW_CODE = np.arange(256, dtype=np.int64)


def _combined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[cuts], np.add.reduceat(counts, cuts) if len(cuts) else counts


def gram_counts(texts: DataFrame, depth: int, lower: bool = True) -> DataFrame:
    """``(label, gram, n)``: how often each run of ``depth + 1`` bytes occurs under each label."""
    return gram_parts(texts, depth, lower).groupBy("label", "gram").agg(F.sum("n").alias("n"))


def gram_parts(texts: DataFrame, depth: int, lower: bool = True) -> DataFrame:
    """``(label, gram, n)`` as counted by each task, so runs repeat.

    ``texts`` has the columns ``label`` and ``text``. A run is numbered in base
    256, the byte itself last and its context before it, nearest byte first.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list] = {}

        def rows(label) -> pa.RecordBatch:
            grams, n = _combined(held.pop(label))
            return pa.RecordBatch.from_arrays(
                [pa.array([label], pa.string()).take(pa.array(np.zeros(len(grams), np.int32))), pa.array(grams), pa.array(n)],
                names=["label", "gram", "n"],
            )

        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            index = labels.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            for i in np.unique(index):
                label = labels.dictionary[int(i)].as_py() if i >= 0 else None
                stream = TextStream(batch.column("text").filter(pa.array(index == i)), lower)
                for a, b in stream.blocks():
                    grams = stream.context(a, b, depth, RAW_CODE, 256) * 256 + stream.symbols[a:b]
                    held.setdefault(label, []).append(np.unique(grams, return_counts=True))
                    if sum(len(k) for k, _ in held[label]) > MERGED:
                        held[label] = [_combined(held[label])]
                        if len(held[label][0][0]) > MERGED // 2:
                            yield rows(label)
        for label in list(held):
            yield rows(label)

    return texts.select(F.col("label").cast("string"), F.col("text").cast("string")).mapInArrow(count, "label string, gram long, n long")


class Alphabet:
    """A code for each byte: the most frequent get one each, the rest share the last code.

    ``inside`` is the log2 probability of a byte given its code: 0 for the
    bytes with a code of their own.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray, size: int):
        seen = np.bincount(grams & 255, weights=n, minlength=256)
        order = np.argsort(-seen, kind="stable")
        own = order[order != END][: size - 2]
        self.size = size
        self.code = np.full(256, size - 1, dtype=np.int64)
        self.code[END] = 0
        self.code[own] = np.arange(1, len(own) + 1)
        shared = (self.code == size - 1) & (np.arange(256) != END)
        self.inside = np.zeros(256)
        self.inside[shared] = np.log2((seen[shared] + 0.5) / (seen[shared] + 0.5).sum())


class ContextTree:
    """Counts of the next symbol for contexts of depth 0 to ``depth``.

    ``contexts[d]`` are the sorted numbers of the contexts of depth ``d``,
    ``counts[d]`` their rows of counts, ``parent[d]`` the row at depth
    ``d - 1`` of the same context without its farthest symbol.
    """

    #: Contexts up to this depth are looked up in one step.
    DIRECT = 3

    def __init__(self, grams: np.ndarray, n: np.ndarray, depth: int, alphabet: Alphabet):
        self.depth, self.alphabet = depth, alphabet
        code, _ = self._digits(grams)
        self._connect([np.unique(code // alphabet.size ** (depth - d)) for d in range(depth + 1)])
        self.counts = self.counted(grams, n)

    @classmethod
    def of_cells(cls, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, depth: int, alphabet: Alphabet) -> ContextTree:
        """The tree of counts that are added up already, with contexts numbered as by ``first_numbers``."""
        tree = cls.__new__(cls)
        tree.depth, tree.alphabet = depth, alphabet
        first = first_numbers(depth, alphabet.size)
        known = np.unique(context)
        cuts = np.searchsorted(known, first)
        tree._connect([known[a:b] - start for a, b, start in zip(cuts, cuts[1:], first)])
        tree.counts = tree.placed(context, symbol, n)
        return tree

    def _connect(self, contexts: list[np.ndarray]) -> None:
        self.contexts = contexts
        size = self.alphabet.size
        self.parent = [np.searchsorted(contexts[d - 1], c // size) if d else np.zeros(len(c), int) for d, c in enumerate(contexts)]
        self.first = np.cumsum([0] + [len(c) for c in contexts])

    def placed(self, context: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        """Tables of counts for each depth from single counts of this tree's contexts, numbered as by ``first_numbers``."""
        size = self.alphabet.size
        numbers = np.concatenate([c + start for c, start in zip(self.contexts, first_numbers(self.depth, size))])
        cells = np.searchsorted(numbers, context) * size + symbol
        table = np.bincount(cells, weights=n, minlength=len(numbers) * size).reshape(-1, size).astype(np.float32)
        return np.split(table, self.first[1:-1])

    def _digits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the full contexts and the symbols after them."""
        code = np.zeros(len(grams), dtype=np.int64)
        for j in range(self.depth):
            code = code * self.alphabet.size + self.alphabet.code[(grams >> (8 * (self.depth - j))) & 255]
        return code, self.alphabet.code[grams & 255]

    def counted(self, grams: np.ndarray, n: np.ndarray, kinds: bool = False) -> list[np.ndarray]:
        """Counts of ``grams`` for the contexts of this tree, one table for each depth.

        With ``kinds``, the tables below full depth hold the number of
        different symbols seen in front of a context and its symbol instead.
        """
        size = self.alphabet.size
        code, symbol = self._digits(grams)
        out = []
        for d, contexts in enumerate(self.contexts):
            here, then, weight = code // size ** (self.depth - d), symbol, n
            if kinds and d < self.depth:
                longer = np.unique((code // size ** (self.depth - d - 1)) * size + symbol)
                here, then, weight = longer // size // size, longer % size, None
            row = np.minimum(np.searchsorted(contexts, here), max(len(contexts) - 1, 0))
            mine = contexts[row] == here if len(contexts) else np.zeros(len(here), bool)
            cells = row[mine] * size + then[mine]
            out.append(np.bincount(cells, weights=None if weight is None else weight[mine], minlength=len(contexts) * size).reshape(-1, size).astype(np.float32))
        return out

    def direct(self) -> np.ndarray:
        """Row, in the stacked tables of all depths, of every possible context of the depth looked up in one step."""
        at = np.zeros(1, dtype=np.int32)
        for d in range(min(self.depth, self.DIRECT) + 1):
            at = np.repeat(at, self.alphabet.size) if d else at
            at[self.contexts[d]] = self.first[d] + np.arange(len(self.contexts[d]), dtype=np.int32)
        return at

    def steps(self) -> list[tuple[int, np.ndarray, int]]:
        """For each greater depth, the first row one symbol up, the sorted steps from there and the row the first one leads to.

        A step is numbered by the row it starts from and the further symbol.
        """
        out, size = [], self.alphabet.size
        for d in range(self.DIRECT + 1, self.depth + 1):
            steps = (self.first[d - 1] + self.parent[d]) * size + self.contexts[d] % size
            out.append((int(self.first[d - 1]), steps, int(self.first[d])))
        return out


def first_numbers(depth: int, size: int) -> list[int]:
    """Number of the first context of each depth, and of one more, when those of all depths are numbered in a row."""
    return [sum(size**i for i in range(d)) for d in range(depth + 2)]


def frequent_contexts(grams: DataFrame, depth: int, symbols: int, most: int) -> tuple[ContextTree, dict[str, list[np.ndarray]]] | None:
    """The tree of the ``most`` frequent contexts of ``gram_counts``, and its tables of counts for each label.

    Rarer contexts are left to their suffixes; contexts as frequent as the first
    one left out are left out too. Spark adds up the counts of every context, so
    only those of the tree are loaded. ``None`` without any run.
    """
    grams = grams.checkpoint()
    last = grams.groupBy(F.col("gram").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n")).toArrow()
    if not len(last):
        return None
    alphabet = Alphabet(last["byte"].to_numpy(), last["n"].to_numpy(), symbols)
    codes = F.array(*[F.lit(int(c)) for c in alphabet.code])

    def code(j: int) -> Column:
        """Code of the ``j``-th byte from the end of a run."""
        return F.get(codes, F.shiftright("gram", 8 * j).bitwiseAND(F.lit(255)).cast("int"))

    numbers, context = [F.lit(0).cast("long")], F.lit(0).cast("long")
    for d, start in enumerate(first_numbers(depth, symbols)[1:-1]):
        context = context * symbols + code(depth - d)
        numbers.append(context + start)
    cells = grams.select("label", F.explode(F.array(*numbers)).alias("context"), code(0).alias("symbol"), "n")
    cells = cells.groupBy("label", "context", "symbol").agg(F.sum("n").alias("n")).checkpoint()
    totals = cells.groupBy("context").agg(F.sum("n").alias("total"))
    rest = totals.orderBy(F.desc("total")).offset(most).first()
    if rest is not None:
        kept = totals.where((F.col("total") > rest.total) | (F.col("context") == 0))
        cells = cells.join(kept, "context", "left_semi")
    table = cells.select("label", "context", "symbol", "n").toArrow().combine_chunks()
    context, symbol, n = (table[c].to_numpy() for c in ("context", "symbol", "n"))
    tree = ContextTree.of_cells(context, symbol, n, depth, alphabet)
    labels = table["label"].combine_chunks().dictionary_encode()
    index = labels.indices.to_numpy()
    names = sorted((label, i) for i, label in enumerate(labels.dictionary.to_pylist()))
    return tree, {label: tree.placed(*(x[index == i] for x in (context, symbol, n))) for label, i in names}


class Scorer:
    """Sums a table of log2 probabilities over whole texts.

    ``tables`` holds one ``(contexts, symbols)`` table for each depth of
    ``tree``, or ``(contexts, symbols, models)`` to score several models at once.
    """

    def __init__(self, tree: ContextTree, tables: list[np.ndarray], lower: bool = True):
        self.alphabet, self.lower = tree.alphabet, lower
        self.direct, self.steps, self.near = tree.direct(), tree.steps(), min(tree.depth, tree.DIRECT)
        self.table = np.concatenate(tables).astype(np.float32)
        self.table = self.table.reshape(-1, *self.table.shape[2:])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log2 probability of each text with its end, and its number of bytes."""
        stream = TextStream(texts, self.lower)
        return self.bits(stream), np.diff(np.append(stream.starts, len(stream.symbols))) - 1

    def bits(self, stream: TextStream) -> np.ndarray:
        """Log2 probability of each text of a stream with its end."""
        totals = np.zeros((len(stream.starts), *self.table.shape[1:]))
        code, size = self.alphabet.code, self.alphabet.size
        for a, b in stream.blocks():
            here = stream.symbols[a:b]
            row = self.direct[stream.context(a, b, self.near, code, size)].astype(np.int64)
            for j, (first, steps, to) in enumerate(self.steps, self.near + 1):
                on = np.flatnonzero(row >= first)
                step = row[on] * size + stream.before(a, b, j, code)[on]
                at = np.searchsorted(steps, step)
                known = np.append(steps, -1)[at] == step
                row[on[known]] = to + at[known]
            bits = self.table[row * size + code[here]]
            rare = self.alphabet.inside[here]
            if rare.any():
                bits = bits + (rare[:, None] if bits.ndim > 1 else rare)
            stream.per_text(a, b, bits, totals)
        return totals
