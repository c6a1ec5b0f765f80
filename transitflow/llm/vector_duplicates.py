"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves, and each half has its own codebook; a pair of codes
is a cell of a grid that is far finer than either codebook. Every vector is put
into its cell and looks for neighbours in the cells nearest to it, in the order
of both distances together. How many cells that takes is measured on vectors
moved to the edge of the similarity, so that the target recall is reached.
Candidates are verified by their cosine in double precision.

Codebooks come from a bounded sample; the index holds every vector. Equal
vectors are compared once. A cell of any size is compared in blocks, and what a
block returns grows with its vectors, not with its links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.rows import column, measured
from transitflow.operators.components import components
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Vectors that codebooks are learned from, and most codes that so many can tell apart.
SAMPLE, MOST_CODES = 20_000, 2_500
#: Different vectors in a cell on average. More vectors get finer codebooks, not larger cells.
CELL_VECTORS = 50
#: Vectors on each side of a block of comparisons.
BLOCK = 2048


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one, shorter ones filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    # Scaled first, so that squares neither overflow nor vanish.
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ codes.T + (codes**2).sum(axis=1)


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters, or fewer for a small sample."""
    codes = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(10):
        nearest = _distances(rows, codes).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(codes))
        sums = np.stack([np.bincount(nearest, weights=c, minlength=len(codes)) for c in rows.T], axis=1)
        codes = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], codes)
    return codes


@dataclass
class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    size: int
    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def nearest_cells(self, rows: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` cells nearest to each row, nearest first.

        A cell can only be among them if the product of its places in both
        lists of codes is at most ``visits``; others are not looked at.
        """
        half = self.size // 2
        near, order = [], []
        for part, codes in ((rows[:, :half], self.left), (rows[:, half:], self.right)):
            d = _distances(part, codes)
            order.append(np.argsort(d, axis=1, kind="stable"))
            near.append(np.take_along_axis(d, order[-1], axis=1))
        i, j = np.divmod(np.arange(len(self.left) * len(self.right)), len(self.right))
        possible = (i + 1) * (j + 1) <= visits
        i, j = i[possible], j[possible]
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0], i[first], axis=1) * len(self.right) + np.take_along_axis(order[1], j[first], axis=1)


def learn_index(sample: np.ndarray, codes: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for rows of length one, and the visits that find ``recall`` of the neighbours at ``cosine``."""
    rng = np.random.default_rng(0)
    size = sample.shape[1]
    index = MultiIndex(size, _codebook(sample[:, : size // 2], codes, rng), _codebook(sample[:, size // 2 :], codes, rng))
    rows = sample[:2000]
    away = rng.standard_normal(rows.shape) * (np.abs(rows) > 0)
    away -= (away * rows).sum(axis=1, keepdims=True) * rows
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), np.finfo(float).tiny)
    moved = cosine * rows + np.sqrt(1 - cosine**2) * away
    cells = len(index.left) * len(index.right)
    index.visits = 1
    while index.visits < cells:
        hit = (index.nearest_cells(rows, index.visits) == index.nearest_cells(moved, 1)).any(axis=1)
        if hit.mean() >= recall:
            break
        index.visits = min(cells, index.visits + max(1, index.visits // 4))
    return index


def _linked(left: pa.Table, right: pa.Table, size: int, cosine: float) -> pa.Table:
    """Compare a block of searching vectors with a block of a cell's members."""
    xs, ys = left["class"].to_numpy(), right["class"].to_numpy()
    if not len(xs) or not len(ys):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    x, y = (unit_rows(t["vector"].combine_chunks(), size) for t in (left, right))
    linked = (x @ y.T >= cosine) & (xs[:, None] != ys)
    x_times, y_times = left["times"].to_numpy(), right["times"].to_numpy()
    x_links = linked @ y_times
    # A member that does not search the other's cell itself is credited here.
    y_links, home = np.zeros(len(ys), dtype=np.int64), left["home"].to_numpy()
    member = right["cells"].combine_chunks()
    searched = member.flatten().to_numpy().reshape(len(ys), -1)
    for cell in np.unique(home[linked.any(axis=1)]):
        mine = home == cell
        y_links += np.where((searched == cell).any(axis=1), 0, x_times[mine] @ linked[mine])
    # One link to the smallest vector reachable within the block keeps all together.
    x_least, y_least, far = xs.copy(), ys.copy(), np.iinfo(np.int64).max
    while True:
        y_next = np.minimum(y_least, np.where(linked, x_least[:, None], far).min(axis=0))
        x_next = np.minimum(x_least, np.where(linked, y_next, far).min(axis=1))
        if (y_next == y_least).all() and (x_next == x_least).all():
            break
        x_least, y_least = x_next, y_next
    a, b, links = np.concatenate([xs, ys]), np.concatenate([x_least, y_least]), np.concatenate([x_links, y_links])
    some = (links > 0) | (a != b)
    return pa.table({"a": a[some], "b": b[some], "links": links[some]})


def near_duplicate_vectors(df: DataFrame, key: str, vector: str, label: str, cosine: float = 0.98, recall: float = 0.99) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns, for each row of ``df``, ``key``, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest ``key`` reachable by links). Rows
    with a null label or vector, only zeros, or a null or non-finite component
    link with nothing, nor do vectors of different lengths. ``recall`` is the
    share of neighbours at exactly ``cosine`` that a search finds from one
    side; closer ones are found more often, and both sides search.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.select(column(key).alias("key"), column(vector).cast("array<double>").alias("vector"), column(label).cast("string").alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("label", "vector")))
    groups = rows.where(F.col("class").isNotNull()).groupBy("class", "label", "vector")
    classes = groups.agg(F.count("*").alias("times"), F.min("key").alias("least")).checkpoint()

    size, n = classes.agg(F.max(F.size("vector")), F.count("*")).first()
    if size is None:
        alone = F.lit(0).cast("long").alias("n_links")
        return rows.select(F.col("key").alias(key), alone, F.col("key").alias("component_id"))
    size += size % 2
    sample = classes.orderBy(F.xxhash64("class")).select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    codes = min(int(np.ceil(np.sqrt(n / CELL_VECTORS))), MOST_CODES)
    index = spark.sparkContext.broadcast(learn_index(unit_rows(sample, size), codes, cosine, recall))

    def cells(batch: pa.Array) -> list[pa.Array]:
        found = index.value.nearest_cells(unit_rows(batch, size), index.value.visits)
        return [pa.FixedSizeListArray.from_arrays(pa.array(found.astype(np.int32).ravel()), found.shape[1]).cast(pa.list_(pa.int32()))]

    placed = measured(classes, "vector", cells, "cells array<int>", keep=["class", "label", "vector", "times"], kind="array<double>")
    group = F.xxhash64("label", F.size("vector"))
    placed = placed.select("row.*", "cells", F.get("cells", F.lit(0)).alias("home")).withColumn("group", group).checkpoint()
    # Large cells are cut into blocks on both sides.
    part = lambda blocks: F.pmod(F.xxhash64("class", F.lit(1)), blocks)
    searches = placed.select("group", F.explode("cells").alias("cell"), "class", "vector", "times", "home")
    sizes = placed.groupBy("group", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("member_blocks"))
    asked = searches.groupBy("group", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("search_blocks"))
    blocks = sizes.join(asked, ["group", "cell"]).checkpoint()
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = searches.join(blocks, ["group", "cell"]).withColumn("i", part(F.col("search_blocks"))).withColumn("j", each("member_blocks"))
    right = placed.withColumn("cell", F.col("home")).join(blocks, ["group", "cell"])
    right = right.withColumn("j", part(F.col("member_blocks"))).withColumn("i", each("search_blocks"))
    left = left.select("group", "cell", "i", "j", "class", "vector", "times", "home")
    right = right.select(*[F.col(c).alias(c + "_of") for c in ("group", "cell", "i", "j")], *[F.col(c).alias(c) for c in ("class", "vector", "times", "cells")])
    found = (
        left.groupBy("group", "cell", "i", "j")
        .cogroup(right.groupBy("group_of", "cell_of", "i_of", "j_of"))
        .applyInArrow(lambda x, y: _linked(x, y, size, cosine), "a long, b long, links long")
        .checkpoint()
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    joined = components(found.where("a <> b").select("a", "b"))
    names = classes.join(joined, F.col("class") == F.col("node"), "left").join(links, F.col("class") == F.col("a"), "left")
    names = names.select("class", "least", F.coalesce("component", "class").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    smallest = names.groupBy("component").agg(F.min("least").alias("component_id"))
    names = names.join(smallest, "component").select("class", "n_links", "component_id")
    return rows.select("key", "class").join(names, "class", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )
