"""Mixes of sources with target weights, chosen by hash thresholds.

Each source has a target number of words. Documents are taken in the order of a
hash of their id, but never sorted: sums by source and leading hash digits show
in which bucket the budget runs out, and only that bucket is looked at again by
its next digits. A document is then taken or not by one comparison, so a larger
budget always holds a smaller one's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.llm.rows import column, keys_small_enough
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Hash digits: ``LEVELS`` of ``BITS`` bits each.
BITS, LEVELS = 12, 5


def document_size(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(key: Column) -> Column:
    """Place of a document in its source's order: ``BITS * LEVELS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, size)`` for each document.

    Sources in ascending order, null last, get the ``weights`` in turn and
    ``share`` times all words between them. A target stops at ``most`` times
    its source's size, and what is over is shared again by weight. The order
    over all sources is one sort of one row for each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    # Sources reach their caps in the order of cap to weight. Once the level that
    # the others would share lies below the next cap, no target is above its cap.
    caps = sources.withColumn("cap", F.col("source_size") * most).withColumn("full_at", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = caps.withColumn("level", left / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(level, F.max("full_at").over(everything)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mixing_plan(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2) -> DataFrame:
    """What to take of each source: ``(source, source_size, target, rounds, threshold)``.

    ``documents`` has ``source``, ``size`` and ``place`` (see
    ``document_hash``). Every document of a source is taken ``rounds`` times,
    and once more if its place is below ``threshold``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("source", "size", "place").checkpoint()
    plan = source_targets(documents, weights, share, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("rounds", rounds.cast("long")).withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
    plan = plan.withColumn("bucket", F.lit(0).cast("long")).checkpoint()
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        edge = plan.select(F.col("source").alias("of"), "left", F.col("bucket").alias("within"))
        place = F.shiftright("place", shift)
        inside = documents.join(keys_small_enough(edge), F.col("source").eqNullSafe(F.col("of")) & (F.shiftright(place, BITS) == F.col("within")))
        sums = inside.groupBy("of", "left", place.alias("next")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("next"))
        # The first bucket that exceeds the budget; a single place is taken if most of it fits.
        room = F.col("left") if level < LEVELS else F.col("left") + F.col("size") / 2
        over = sums.withColumn("upto", upto).where(F.col("upto") > room)
        first = over.groupBy("of").agg(F.min(F.struct("next", (F.col("left") - F.col("upto") + F.col("size")).alias("rest"))).alias("first"))
        end = F.shiftleft(F.col("bucket") + 1, BITS)
        plan = (
            plan.join(first, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "rounds", F.coalesce("first.rest", F.lit(0.0)).alias("left"), F.coalesce("first.next", end).alias("bucket"))
            .checkpoint()
        )
    return plan.select("source", "source_size", "target", "rounds", F.col("bucket").alias("threshold"))


def with_copies(df: DataFrame, plan: DataFrame, source: Column, place: Column) -> DataFrame:
    """``(row, plan, copies)``: how often the mix takes each row of ``df``."""
    rows = df.select(F.struct("*").alias("row"), source.alias("_source"), place.alias("_place"))
    plan = keys_small_enough(plan).select(F.struct("*").alias("plan"))
    copies = F.col("plan.rounds") + (F.col("_place") < F.col("plan.threshold")).cast("long")
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("plan.source"))).select("row", "plan", copies.alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the mix takes, with ``copies``, how often it repeats each.

    ``documents`` has ``doc_id``, ``source`` and ``text``. A column of its own
    called ``copies`` is replaced.
    """
    documents = documents.select(*[column(c) for c in documents.columns if c.lower() != "copies"])
    place = document_hash(F.col("doc_id"))
    plan = mixing_plan(documents.select("source", document_size(F.col("text")).alias("size"), place.alias("place")))
    return with_copies(documents, plan, F.col("source"), place).where("copies > 0").select("row.*", "copies")
