"""Quality filter: how well a model of trusted text predicts a document.

An interpolated modified Kneser-Ney model over bytes learns from trusted
documents, case and punctuation included. Its counts stay in shards (see
``kneser_ney``), which the runs of the documents join to get their
probabilities. Those of the most frequent runs are looked up in a table of
bounded size, the others are joined back to their documents. A document is
rejected when its perplexity lies above the limit of its language, a high
quantile of the trusted documents in it.

A few bytes of context do not see that a whole word or sentence is repeated over
and over. So a document is also rejected when most of its neighbouring words
stood together shortly before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.context_tree import RAW_CODE, TextStream, gram_parts
from transitflow.llm.kneser_ney import run_scores
from transitflow.llm.rows import column, keys_small_enough, measured, most_used
from transitflow.llm.words import mixed, sums_by_text, word_hashes
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Runs that every task holds (16 bytes each, and 8 for each model).
FREQUENT = 1_000_000
#: Words among which a repeated pair counts; over long stretches, normal text repeats pairs too.
STRETCH = 500


def repeated_pairs(texts: pa.Array) -> np.ndarray:
    """Share of each text's pairs of neighbouring words that occur before in the same stretch of text."""
    words, firsts = word_hashes(TextStream(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    place = np.arange(len(words)) - firsts[text]
    pairs = mixed(np.roll(words, 1)) ^ words ^ mixed((text << 32) + place // STRETCH)
    second = np.flatnonzero(place > 0)
    new = np.zeros(len(words))
    new[second[np.unique(pairs[second], return_index=True)[1]]] = 1
    return 1 - (sums_by_text(new, firsts) + (np.diff(firsts) < 2)) / np.maximum(np.diff(firsts) - 1, 1)


class RunValues:
    """Sums of the values of known runs over texts, for several models at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, depth: int):
        order = np.argsort(keys)
        # One more entry, which no run equals, answers searches past the end.
        self.keys, self.depth = np.append(keys[order], np.int64(2**63 - 1)), depth
        self.values = np.concatenate([values[order], np.zeros((1, values.shape[1]))])

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Summed bits, bytes with the end, repeated pairs and remaining runs of each text."""
        stream = TextStream(texts, lower=False)
        bits, rest, owners = np.zeros((len(texts), self.values.shape[1])), [], []
        for a, b in stream.blocks():
            runs = stream.context(a, b, self.depth, RAW_CODE, 256) * 256 + stream.symbols[a:b]
            at = np.searchsorted(self.keys, runs)
            at[self.keys[at] != runs] = len(self.keys) - 1
            stream.per_text(a, b, self.values[at], bits)
            left = np.flatnonzero(at == len(self.keys) - 1)
            rest.append(runs[left])
            owners.append(np.searchsorted(stream.starts, left + a, "right") - 1)
        rest, owners = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rest, owners))
        ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))])
        lengths = np.diff(np.append(stream.starts, len(stream.symbols)))
        sums = pa.FixedSizeListArray.from_arrays(pa.array(bits.ravel()), bits.shape[1]).cast(pa.list_(pa.float64()))
        return [sums, pa.array(lengths), pa.array(repeated_pairs(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rest))]


@dataclass
class QualityModel:
    """Counts of runs in trusted text with the highest accepted perplexity for each language."""

    #: ``(run, every, half_0, half_1)``: how often each run occurs in all trusted text and in its halves.
    counts: DataFrame | None
    depth: int = 3
    limits: dict[str, float] = field(default_factory=dict)
    #: For languages without trusted documents, and for a null language.
    limit: float = float("inf")

    def limit_of(self, language: Column) -> Column:
        """Highest accepted perplexity for the language in a column."""
        limit = F.lit(self.limit)
        if not self.limits:
            return limit
        table = F.create_map(*[F.lit(x) for pair in self.limits.items() for x in pair])
        return F.coalesce(F.try_element_at(table, language), limit)


def _run_counts(texts: DataFrame, depth: int) -> DataFrame:
    """``(run, uses, half_0, half_1)`` of the column ``text``, by the column ``label``."""
    of = lambda half: F.sum(F.when(F.col("label") == half, F.col("n")).otherwise(0))
    return gram_parts(texts, depth, lower=False).groupBy(F.col("gram").alias("run")).agg(F.sum("n").alias("uses"), of("0").alias("half_0"), of("1").alias("half_1"))


def perplexities(
    df: DataFrame, model: QualityModel, under: Sequence[str] = ("every",), text: str = "text", keep: Sequence[str] | None = None, frequent: int = FREQUENT
) -> DataFrame:
    """``(row, perplexity, repeated)`` for every row; a null text counts as empty.

    ``perplexity`` has one value for each of the counts in ``under``.
    ``frequent`` bounds what every task holds and does not change the results.
    """
    if model.counts is None:
        one = F.array(F.lit(1.0)).alias("perplexity")
        return measured(df, text, lambda texts: [pa.array(repeated_pairs(texts))], "repeated double", keep).select("row", one, "repeated")
    texts = df.select(F.lit(None).cast("string").alias("label"), column(text).alias("text"))
    runs = _run_counts(texts, model.depth).select("run", "uses", *[F.lit(0).cast("long").alias(c) for c in under])
    runs = runs.unionAll(model.counts.select("run", F.lit(0).cast("long"), *under)).groupBy("run").agg(*[F.sum(c).alias(c) for c in ("uses", *under)])
    table = run_scores(runs, under, model.depth).where("uses > 0").checkpoint()
    held, complete = most_used(table, frequent)
    held = held.select("run", "values").toArrow()
    values = held["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(under))
    held = df.sparkSession.sparkContext.broadcast(RunValues(held["run"].to_numpy(), values, model.depth))
    found = measured(df, text, lambda texts: held.value(texts), "bits array<double>, symbols long, repeated double, rest array<long>", keep)
    if not complete:
        # Numbers follow the stored partitions, so they do not change.
        found = found.checkpoint().withColumn("id", F.monotonically_increasing_id())
        rest = found.select("id", F.explode("rest").alias("run")).join(table.select("run", "values"), "run")
        rest = rest.groupBy("id").agg(F.array(*[F.sum(F.get("values", F.lit(i))) for i in range(len(under))]).alias("more"))
        more = F.when(F.col("more").isNull(), F.col("bits")).otherwise(F.zip_with("bits", "more", lambda a, b: a + b))
        found = found.join(rest, "id", "left").withColumn("bits", more)
    return found.select("row", F.transform("bits", lambda b: F.pow(F.lit(2.0), -b / F.col("symbols"))).alias("perplexity"), "repeated")


def learn_quality(documents: DataFrame, labels: DataFrame, quantile: float = 0.995, depth: int = 3) -> QualityModel:
    """Learn from the documents that ``labels`` call good, all of them.

    ``documents`` has ``doc_id``, ``lang`` and ``text``; ``labels`` has
    ``doc_id`` and ``quality``, 1 for good. A document with both labels, or
    a null one, is not trusted. ``quantile`` is the share of the trusted
    documents of a language that its limit accepts. Without trusted
    documents, the model accepts everything but repetitive text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    good = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.coalesce(F.col("quality"), F.lit(0))).alias("worst"), F.max("quality").alias("best"))
        .where((F.col("worst") == 1) & (F.col("best") == 1))
        .select("doc_id")
    )
    trusted = documents.select("doc_id", "lang", "text").join(keys_small_enough(good), "doc_id", "left_semi")
    trusted = trusted.where(F.length("text") > 0)
    # Copies of a text fall into one half, so neither half's model knows the other's texts.
    trusted = trusted.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    counts = _run_counts(trusted.select(F.col("half").alias("label"), "text"), depth).withColumnRenamed("uses", "every").checkpoint()
    sizes = counts.agg(F.sum("half_0"), F.sum("half_1")).first()
    if sizes[0] is None:
        return QualityModel(None)
    # A text that a model has learned is predicted too well to set a limit, so each half judges the other.
    others = [other if size else "every" for other, size in (("half_1", sizes[1]), ("half_0", sizes[0]))]
    model = QualityModel(counts, depth)
    found = perplexities(trusted, model, others, keep=["lang", "half"])
    found = found.select(F.col("row.lang").alias("lang"), F.get("perplexity", F.col("row.half")).alias("perplexity"))
    at = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    # One row for each language, and one over all of them.
    rows = found.groupingSets([[F.col("lang")], []], "lang").agg(F.grouping("lang").alias("over_all"), at).collect()
    model.limits = {r["lang"]: r["limit"] for r in rows if not r["over_all"] and r["lang"] is not None}
    model.limit = next(r["limit"] for r in rows if r["over_all"])
    return model


def judge_quality(df: DataFrame, model: QualityModel, keep: Sequence[str] | None = None, most_repeated: float = 0.5) -> DataFrame:
    """``(row, perplexity, highest, repeated, accepted)`` for every row of ``df``, which has ``lang`` and ``text``.

    ``repeated`` is the share of neighbouring words that stood together shortly
    before; ``most_repeated`` is the highest that is accepted.
    """
    kept = None if keep is None else list(dict.fromkeys([*keep, "lang"]))
    highest = model.limit_of(F.col("row").getField("lang"))
    found = perplexities(df, model, keep=kept).select("row", F.get("perplexity", F.lit(0)).alias("perplexity"), highest.alias("highest"), "repeated")
    return found.withColumn("accepted", (F.col("perplexity") <= F.col("highest")) & (F.col("repeated") <= most_repeated))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model of those called good in ``labels`` accepts."""
    return judge_quality(documents, learn_quality(documents, labels)).where("accepted").select("row.*")
