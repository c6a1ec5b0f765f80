"""Manifest of a dataset as trees of digests, with a proof for every row that it belongs there.

The rows of a group (for example a language) are the leaves of one tree, and
the roots of the groups are the leaves of a last tree. A node is the SHA-256 of
up to eight nodes below it. Only every second level is stored, as rows that
each hold one aligned subtree's lowest nodes (at most 64). A proof needs the
siblings on all levels: each subtree computes its missing levels again from the
nodes it holds, hands out the siblings, and forgets them.

Digests are lower-case hexadecimal text, and nodes are digests of that text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.llm.rows import column, keys_small_enough, packed

#: Nodes below one node.
WIDTH = 8
#: Levels from one stored level to the next.
STRIDE = 2
SPAN = WIDTH**STRIDE
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else byte count, colon and the value as text."""

    def part(value: Column) -> Column:
        text = value.cast("string").cast("binary")
        size = F.octet_length(text).cast("string")
        return F.coalesce(F.concat(size.cast("binary"), F.lit(b":"), text), F.lit(b"-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """Root that follows from a leaf's digest and its proof; it differs from the manifest's if the row was changed."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _next_size(size: int) -> int:
    return -(-size // WIDTH)


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """Levels of a subtree from the stored nodes up to its top; the whole tree has ``size`` nodes on the stored level."""
    levels = [digests]
    while size > 1 and len(levels) <= STRIDE:
        below = levels[-1]
        runs = ("".join(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
        size = _next_size(size)
    return levels


def _siblings(levels: list[list[str]], node: int) -> list[dict[str, str]]:
    """What stands before and after a node and its ancestors, below the subtree's top."""
    steps = []
    for level in levels[:-1]:
        first = node - node % WIDTH
        steps.append({"before": "".join(level[first:node]), "after": "".join(level[node + 1 : first + WIDTH])})
        node //= WIDTH
    return steps


def _tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Top node of each subtree."""
    for batch in batches:
        sizes, tops = batch.column("size").to_pylist(), []
        for i, size in enumerate(sizes):
            tops.append(_levels(batch.column("nodes")[i].values.field("digest").to_pylist(), size)[-1][0])
            for _ in range(STRIDE):
                sizes[i] = _next_size(sizes[i])
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("place"), pa.array(sizes, pa.int64()), pa.array(tops, pa.string())],
            names=["tree", "place", "size", "digest"],
        )


def _handed_down(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Siblings for every stored node of each subtree, up to the root; one batch for each subtree bounds the memory."""
    steps_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for i in range(batch.num_rows):
            nodes = batch.column("nodes")[i].values
            levels, above = _levels(nodes.field("digest").to_pylist(), batch.column("size")[i].as_py()), batch.column("steps")[i].as_py()
            steps = [_siblings(levels, node) + above for node in range(len(nodes))]
            repeated = [pa.repeat(batch.column(name)[i], len(nodes)) for name in ("tree", "subroot")]
            yield pa.RecordBatch.from_arrays(
                [*repeated, *(nodes.field(name) for name in ("place", "digest", "row")), pa.array(steps, steps_type)],
                names=["tree", "subroot", "place", "digest", "row", "steps"],
            )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: the stored levels of the groups' trees and of the last tree, lowest first, and the root."""

    folder: str
    group_levels: int
    root_levels: int
    root: str | None


def _placed(nodes: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Nodes with their place in their tree, from 0, and the size of the largest tree.

    Sorted nodes are written first, numbered within each task's part. A table of
    how many nodes of each tree every part holds turns that into places, so no
    task sees a whole tree.
    """
    order = ["tree", "key", "digest"]
    numbered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    nodes = nodes.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("number", 33))
    blocks = nodes.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    blocks = blocks.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    largest = blocks.agg(F.max("size")).first()[0] or 0
    placed = nodes.join(keys_small_enough(blocks), ["tree", "part"])
    return placed.select("tree", (F.col("number") + F.col("shift")).alias("place"), "size", "digest", "row"), largest


def _store_trees(nodes: DataFrame, folder: str) -> tuple[int, DataFrame]:
    """Store every second level of the trees over ``(tree, key, digest, row)``; the number of levels stored, and the roots."""
    (nodes, size), count = _placed(nodes, f"{folder}/sorted"), 0
    while True:
        subtrees = nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("place")).agg(
            F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")
        )
        subtrees.write.parquet(f"{folder}/{count}")
        subtrees, count, size = nodes.sparkSession.read.parquet(f"{folder}/{count}"), count + 1, -(-size // SPAN)
        nodes = subtrees.mapInArrow(_tops, "tree string, place long, size long, digest string")
        if size <= 1:
            return count, nodes
        nodes = nodes.withColumn("row", F.lit(None).cast("string"))


def write_manifest(df: DataFrame, folder: str, key: str, group: str, digest: str, keep: Sequence[str] = ()) -> Manifest:
    """Store the manifest of all rows of ``df`` in a new folder.

    ``digest`` names the column with each row's leaf digest, ``group`` the one
    that assigns rows to trees (as text, null first), and ``key`` the one that
    orders a tree's leaves; equal and null keys are leaves of their own, ordered
    by digest. ``keep`` names further columns that come back with the proofs;
    their types must be sortable. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit(""))
    leaves = df.select(tree.alias("tree"), column(key).alias("key"), column(digest).alias("digest"), packed(df, [key, *keep]).alias("row"))
    group_levels, roots = _store_trees(leaves, f"{folder}/groups")
    above = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    root_levels, root = _store_trees(above, f"{folder}/root")
    top = root.select("digest").first()
    manifest = Manifest(folder, group_levels, root_levels, top and top.digest)
    row = [(manifest.group_levels, manifest.root_levels, manifest.root)]
    df.sparkSession.createDataFrame(row, "group_levels int, root_levels int, root string").coalesce(1).write.parquet(f"{folder}/manifest")
    return manifest


def open_manifest(spark: SparkSession, folder: str) -> Manifest:
    """A manifest that ``write_manifest`` stored."""
    return Manifest(folder, *spark.read.parquet(f"{folder}/manifest").first())


def _hand_down(spark: SparkSession, folder: str, levels: int, above: DataFrame) -> DataFrame:
    """Proofs of all leaves from those of the trees' roots, ``(tree, place, subroot, steps)``."""
    for level in reversed(range(levels)):
        subtrees = spark.read.parquet(f"{folder}/{level}")
        row = T.StructField("row", subtrees.schema["nodes"].dataType.elementType["row"].dataType)
        fields = T._parse_datatype_string(f"tree string, subroot string, place long, digest string, steps {STEPS}").fields
        joined = subtrees.join(above.select("tree", "place", "subroot", "steps"), ["tree", "place"])
        above = joined.mapInArrow(_handed_down, T.StructType([*fields[:4], row, fields[4]]))
    return above


def membership_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """``(row, leaf, subroot, root, steps)`` for every row of the dataset.

    ``row`` holds its key and the kept columns. ``steps`` is the proof: for each
    level from the leaf to the root, the digests before and after the node in its
    run of eight, joined. ``folded_root`` follows it.
    """
    start = spark.range(1).select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit("").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    roots = _hand_down(spark, f"{manifest.folder}/root", manifest.root_levels, start)
    trees = roots.select("row.tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "steps")
    leaves = _hand_down(spark, f"{manifest.folder}/groups", manifest.group_levels, trees)
    return leaves.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "steps")
