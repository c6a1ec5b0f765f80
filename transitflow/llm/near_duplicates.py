"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of word shingles. Two small collections of MinHash pairs are
computed; a table key combines one pair of each, so eight and eight pairs (32
hash functions) give 64 keys of four hash values, which would otherwise take
256. At a similarity of 0.8, two documents share a key with a chance of 99.9%.

Documents with the same set form one class, and only classes are compared.
Buckets with the same most central member, which is often what the others were
copied from, form one cell. All pairs of a cell are compared on their full sets,
inside tasks that return one link for each linked member. A large cell is dealt
out in parts of bounded size, each with its centre. Members whose part does not
join them with the centre then meet every other member of the cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.context_tree import TextStream
from transitflow.llm.rows import column, keys_small_enough, measured, packed
from transitflow.llm.words import mixed, word_hashes
from transitflow.operators.components import components
from transitflow.sources.workspace import ensure_checkpoint_dir

#: MinHash pairs in each of the two collections.
PAIRS = 8
_FACTORS = mixed(np.arange(1000, 1000 + 4 * PAIRS)) | np.uint64(1)
_PLACES = mixed(np.arange(2000, 2064)) | np.uint64(1)
#: Sets, and shingles in them, that a part of a cell has at most on average.
PART_SETS, PART_SHINGLES = 512, 1_000_000
#: Cells of the table of sets by shingles that a task holds at once.
TABLE_CELLS = 1 << 23


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text with fewer than ``words`` words, but not none, has one shingle of all.
    """
    hashes, firsts = word_hashes(TextStream(texts))
    n = np.diff(firsts)
    sizes = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), sizes)
    at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[text]
    last = firsts[text + 1]
    sums = np.zeros(len(text), dtype=np.uint64)
    for k in range(words):
        inside = at + k < last
        sums[inside] += hashes[at[inside] + k] * _PLACES[k]
    shingles = mixed(sums)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(n)))])


def _set_ids(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return mixed(sums[firsts[1:]] - sums[firsts[:-1]]).view(np.int64)


def _signatures(texts: pa.Array, words: int) -> list[pa.Array]:
    """Set size, set number, both collections of MinHash pairs."""
    shingles, firsts = shingle_sets(texts, words)
    sizes = np.diff(firsts)
    filled = sizes > 0
    least = np.zeros((len(sizes), 4 * PAIRS), dtype=np.uint64)
    for f, factor in enumerate(_FACTORS):
        values = shingles * factor
        values ^= values >> np.uint64(32)
        values *= _FACTORS[f - 1]
        if filled.any():
            least[filled, f] = np.minimum.reduceat(values, firsts[:-1][filled])
    pairs = mixed(least[:, ::2] ^ mixed(least[:, 1::2])).view(np.int64)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(half.ravel()), PAIRS).cast(pa.list_(pa.int64())) for half in (pairs[:, :PAIRS], pairs[:, PAIRS:])]
    return [pa.array(sizes), pa.array(_set_ids(shingles, firsts)), *lists]


def _sets(df: DataFrame, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """``(class, shingles)`` of the texts whose hash is in ``wanted``; a few rows may repeat."""
    texts = df.select(column(text).cast("string").alias("text")).where(F.col("text").isNotNull())
    texts = texts.withColumn("text_hash", F.xxhash64("text")).join(keys_small_enough(wanted), "text_hash", "left_semi")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, dtype=np.int64)
        for batch in batches:
            _, first = np.unique(batch.column("text_hash").to_numpy(), return_index=True)
            shingles, firsts = shingle_sets(batch.column("text").take(pa.array(first)), words)
            ids = _set_ids(shingles, firsts)
            lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(shingles.view(np.int64)))
            new = ~np.isin(ids, done)
            done = np.union1d(done, ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), lists], names=["class", "shingles"]).filter(pa.array(new))

    return texts.mapInArrow(run, "class long, shingles array<long>").dropDuplicates(["class"])


def first_linked(sets: pa.ListArray, percent: int) -> np.ndarray:
    """For each set, the place of the first one that it is linked with, directly or through others."""
    shingles, sizes = sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    number = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    # What only one set has is in no intersection.
    shared = np.bincount(number) > 1
    owner, number = owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    both = np.diag(sizes.astype(np.float64))
    step = max(1, TABLE_CELLS // len(sizes))
    for a in range(0, int(shared.sum()), step):
        here = slice(*np.searchsorted(number, [a, a + step]))
        table = np.zeros((len(sizes), int(number[here][-1]) - a + 1), dtype=np.float32)
        table[owner[here], number[here] - a] = 1
        both += table @ table.T
    np.fill_diagonal(both, sizes)
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    first, before = np.arange(len(sizes)), None
    while before is None or (first != before).any():
        before = first
        first = np.where(linked, first, len(first)).min(axis=1)
        first = first[first]
    return first


def _links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(x, y)`` from each linked member of a part to the first one of its group there.

    ``placed`` has ``cell``, ``part`` and ``class``; the centre, if there, comes first.
    """
    rows = placed.join(sets, "class").select("cell", "part", "class", "shingles")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place, found = [], None, []

        def compare() -> None:
            part = pa.Table.from_batches(held).combine_chunks()
            ids = part["class"].to_numpy()
            first = first_linked(part["shingles"].combine_chunks(), percent)
            more = first != np.arange(len(first))
            found.append((ids[more], ids[first[more]]))

        def links() -> pa.RecordBatch:
            x, y = (np.concatenate(ids) if found else np.zeros(0, np.int64) for ids in (list(zip(*found)) or [(), ()]))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], names=["x", "y"])

        for batch in batches:
            cell, part = batch.column("cell").to_numpy(), batch.column("part").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (part[1:] != part[:-1])])[: len(cell)])
            for a, b in zip(starts, [*starts[1:], len(cell)]):
                if held and place != (cell[a], part[a]):
                    compare()
                    held.clear()
                place = cell[a], part[a]
                held.append(batch.slice(a, b - a))
            yield links()
        if held:
            compare()
            yield links()

    return rows.repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("class") != F.col("cell")).mapInArrow(run, "x long, y long")


def _parts(sets: Column, shingles: Column) -> Column:
    """Into how many parts so many sets are dealt."""
    return F.ceil(F.greatest(sets / PART_SETS, shingles / PART_SHINGLES))


def _dealt(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(cell, part, class)``: each member in one part of its cell, the centre in all."""
    part = F.when(F.col("class") == F.col("cell"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    part = part.otherwise(F.array(F.pmod(F.xxhash64("class"), "parts")))
    return cells.join(sizes, "cell").select("cell", "class", F.explode(part).alias("part"))


def _dealt_apart(cells: DataFrame, sizes: DataFrame, links: DataFrame) -> DataFrame:
    """``(cell, part, class)`` such that members not linked with the centre share a part with every member of their cell."""
    joined = links.select(F.col("x").alias("class"), F.col("y").alias("cell"), F.lit(True).alias("joined")).distinct()
    placed = cells.join(sizes.where("parts > 1"), "cell").join(joined, ["cell", "class"], "left")
    apart = F.col("joined").isNull() & (F.col("class") != F.col("cell"))
    placed = placed.select("cell", "class", "n", "parts", apart.alias("apart")).checkpoint()
    others = placed.where("apart").groupBy("cell").agg(_parts(F.count("*"), F.sum("n")).alias("others"))
    # Parts form a grid: every member fills one row of it, and those apart one column too.
    row, place = F.pmod(F.xxhash64("class"), "parts"), F.pmod(F.xxhash64("class", F.lit(1)), "others")
    along = F.transform(F.sequence(F.lit(0).cast("long"), F.col("others") - 1), lambda i: row * F.col("others") + i)
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: i * F.col("others") + place)
    part = F.when(F.col("apart"), F.array_union(along, across)).otherwise(along)
    return placed.join(others, "cell").select("cell", "class", F.explode(part).alias("part"))


def near_duplicate_groups(df: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``df`` whose texts are linked, directly or through others.

    Texts are linked if their sets of ``words``-word shingles have at least
    ``percent`` percent of their union in common. Returns, for each row,
    ``key``, ``text_hash``, ``n_shingles``, ``group`` and ``component_id``, the
    smallest ``key`` in its group. A text without words, or null, is linked
    with nothing and has no group. A null ``key`` joins a group but never
    names it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fields = "n long, class long, one array<long>, two array<long>"
    source = df.select(column(key).alias("key"), column(text).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = measured(source, "text", lambda texts: _signatures(texts, words), fields, keep=["key", "text_hash"])
    signed = signed.select("row.*", *fields.replace(",", "").split()[::2]).checkpoint()

    classes = signed.where("n > 0").groupBy("class", "n").agg(F.min("key").alias("least"), F.min("text_hash").alias("text_hash"), F.min("one").alias("one"), F.min("two").alias("two"))
    classes = classes.checkpoint()
    keyed = classes.select("class", "n", "two", F.posexplode("one").alias("i", "a"))
    keyed = keyed.select("class", "n", "i", "a", F.posexplode("two").alias("j", "b"))
    keyed = keyed.select(F.xxhash64("i", "j", "a", "b").alias("bucket"), "class", "n")
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    members = keyed.join(keys_small_enough(shared), "bucket").checkpoint()
    # What many copies were made from shares more buckets with them than they do with each other.
    central = members.groupBy("class").agg(F.sum("members").alias("central"))
    placed = members.join(central, "class").select("bucket", F.struct(-F.col("central"), "class").alias("place"))
    centres = placed.groupBy("bucket").agg(F.min("place")["class"].alias("cell"))
    cells = members.join(centres, "bucket").select("cell", "class", "n").distinct().checkpoint()
    sizes = cells.groupBy("cell").agg(_parts(F.count("*"), F.sum("n")).alias("parts")).checkpoint()

    wanted = classes.join(central, "class", "left_semi").select("text_hash").distinct()
    sets = _sets(df, text, words, wanted.checkpoint()).checkpoint()
    links = _links(_dealt(cells, sizes), sets, percent).checkpoint()
    if not sizes.where("parts > 1").isEmpty():
        links = links.unionAll(_links(_dealt_apart(cells, sizes, links), sets, percent))
    groups = components(links)

    names = classes.select("class", "least").join(groups, F.col("class") == F.col("node"), "left").select("class", "least", F.coalesce("component", "class").alias("component"))
    smallest = names.groupBy("component").agg(F.min("least").alias("component_id"))
    names = names.join(smallest, "component").select("class", F.col("component").alias("group"), "component_id")
    plain = signed.select("key", "text_hash", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("class")).alias("class"))
    return plain.join(names, "class", "left").select(
        F.col("key").alias(key), "text_hash", "n_shingles", "group", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )


def without_near_duplicates(df: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with one row of each group of near-duplicates, that with the smallest ``key``.

    Rows without words all stay. Of rows with the same ``key`` and text, one stays.
    """
    found = near_duplicate_groups(df, key, text, words, percent).where(F.col("group").isNotNull())
    row = F.struct(column(key).isNull().alias("last"), column(key).alias("key"), "text_hash")
    rows = found.groupBy("group", row.alias("row")).agg(F.count("*").alias("times")).checkpoint()
    first = rows.groupBy("group").agg(F.min("row").alias("first"))
    rows = rows.join(first, "group").withColumn("stays", F.col("row") == F.col("first"))
    marks = rows.where(~F.col("stays") | (F.col("times") > 1)).select("row.key", "row.text_hash", "stays").checkpoint()

    source = df.select(packed(df).alias("row"), column(key).alias("_key"), F.xxhash64(column(text).cast("string")).alias("_hash"))

    def same(marks: DataFrame) -> tuple[DataFrame, Column]:
        return keys_small_enough(marks), (F.col("_hash") == F.col("text_hash")) & F.col("_key").eqNullSafe(F.col("key"))

    kept = source.join(*same(marks), "left_anti")
    repeated = marks.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionAll(source.join(*same(repeated), "left_semi").dropDuplicates(["_key", "_hash"]))
    return kept.select("row.*")
