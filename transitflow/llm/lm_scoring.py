"""Scores of documents under a language model learned from the corpus.

The model is context-tree weighting over bytes (see ``ctw``). A unigram model
of words with add-one smoothing is scored beside it as a yardstick. Both grow
with the corpus and are tables in Spark: one row for each run of six bytes, one
for each word.

A text's score is a sum over its runs and words. The most frequent ones are
looked up in a table of bounded size that every task holds. The others are
joined, which moves only them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.context_tree import RAW_CODE, TextStream, gram_parts
from transitflow.llm.ctw import DEPTH, run_scores
from transitflow.llm.rows import column, measured, most_used, packed
from transitflow.llm.words import sums_by_text, word_hashes
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Runs and words that every task holds (24 bytes each).
FREQUENT = 1_000_000


def word_keys(stream: TextStream) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, and where each text's begin. They are negative, which tells them from runs."""
    hashes, firsts = word_hashes(stream)
    return (hashes | np.uint64(1 << 63)).view(np.int64), firsts


def word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)`` for every word in the column ``text``."""

    def count(batches):
        for batch in batches:
            words, n = np.unique(word_keys(TextStream(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score_table(source: DataFrame) -> DataFrame:
    """``(key, uses, value)`` for all runs and learned words of ``source``, which has ``learn`` and ``text``.

    ``value`` is the log2 probability of a run's last byte, or the log10 of a
    word's count and one.
    """
    runs = gram_parts(source.select(F.col("learn").cast("string").alias("label"), "text"), DEPTH)
    learned = F.when(F.col("label") == "true", F.col("n")).otherwise(0)
    runs = runs.groupBy(F.col("gram").alias("run")).agg(F.sum("n").alias("uses"), F.sum(learned).alias("n"))
    words = word_counts(source.where("learn"))
    return run_scores(runs).toDF("key", "uses", "value").unionAll(words.select("key", F.col("n").alias("uses"), F.log10(F.col("n") + 1)))


class FrequentScores:
    """Sums over texts of the values of frequent runs and words, with the keys of all others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        # One more entry, which no key equals, answers searches past the end.
        self.keys, self.values = np.append(keys[order], np.int64(2**63 - 1)), np.append(values[order], 0.0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, 0 where unknown, and which keys are known."""
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], 0.0), known

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Words, known words, summed word values, summed bits and remaining keys of each text."""
        stream = TextStream(texts)
        bits, rest, owners = np.zeros(len(texts)), [], []
        for a, b in stream.blocks():
            runs = stream.context(a, b, DEPTH, RAW_CODE, 256) * 256 + stream.symbols[a:b]
            values, known = self.find(runs)
            stream.per_text(a, b, values, bits)
            left = np.flatnonzero(~known)
            rest.append(runs[left])
            owners.append(np.searchsorted(stream.starts, left + a, "right") - 1)
        words, firsts = word_keys(stream)
        values, known = self.find(words)
        rest.append(words[~known])
        owners.append(np.repeat(np.arange(len(texts)), np.diff(firsts))[~known])
        rest, owners = np.concatenate(rest), np.concatenate(owners)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))])
        rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rest[np.argsort(owners, kind="stable")]))
        return [pa.array(np.diff(firsts)), pa.array(sums_by_text(known, firsts).astype(np.int64)), pa.array(sums_by_text(values, firsts), pa.float64()), pa.array(bits), rest]


def frequent_scores(table: DataFrame, most: int = FREQUENT) -> FrequentScores:
    """The most used rows of a score table, at most ``most``."""
    rows = most_used(table, most)[0].select("key", "value").toArrow()
    return FrequentScores(rows["key"].to_numpy(), rows["value"].to_numpy())


def score_texts(df: DataFrame, learn: str, text: str = "text", keep: list[str] | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Score every whole text of ``df`` under models of the rows whose column ``learn`` is true.

    Returns ``row`` (the columns in ``keep``, or all), ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in learned texts), ``train_tokens``,
    ``base_score`` (log10 probability under the word model) and ``score``
    (log10 probability under the byte model, the end included). A null text
    counts as empty, a null in ``learn`` as false. Repeated rows are scored
    one by one. ``frequent`` bounds what every task holds and does not change
    the scores.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    source = df.select(
        packed(df, keep).alias("row"), F.coalesce(column(learn), F.lit(False)).alias("learn"), column(text).cast("string").alias("text")
    )
    table = score_table(source).checkpoint()
    held = spark.sparkContext.broadcast(frequent_scores(table, frequent))
    ends = source.where("learn").count()
    is_word = F.col("key") < 0
    # A word's value is the logarithm of its count and one.
    words = table.where(is_word).agg(F.count("*").alias("kinds"), F.coalesce(F.sum("uses"), F.lit(0)).alias("n")).first()
    total, vocabulary = words.n + ends, words.kinds + (ends > 0)

    fields = "words long, known long, logs double, bits double, rest array<long>"
    scored = measured(source, "text", lambda texts: held.value(texts), fields, keep=["row"]).checkpoint()
    # Numbers follow the stored partitions, so they do not change.
    scored = scored.withColumn("id", F.monotonically_increasing_id())
    rest = scored.select("id", F.explode("rest").alias("key")).join(table.select("key", "value"), "key")
    rest = rest.groupBy("id").agg(
        F.count_if(is_word).alias("more_known"),
        F.sum(F.when(is_word, F.col("value")).otherwise(0.0)).alias("more_logs"),
        F.sum(F.when(is_word, 0.0).otherwise(F.col("value"))).alias("more_bits"),
    )
    found = scored.drop("rest").join(rest, "id", "left").na.fill(0, ["more_known", "more_logs", "more_bits"])
    tokens = F.col("words") + 1
    return found.select(
        "row.row",
        tokens.alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") + float(np.log10(ends + 1)) - tokens * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        ((F.col("bits") + F.col("more_bits")) * float(np.log10(2))).alias("score"),
    )
