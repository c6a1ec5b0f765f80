"""Passages of benchmark items inside documents, found by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` words in every window of
neighbouring hashes. Two texts that share ``span`` words in a row share at least
one fingerprint, so joining fingerprints misses no such passage. Documents with
a common fingerprint are then looked at closely: every run of ``span`` words
that also stands in an item extends the hit, and what these runs cover counts.

Everything here is a DataFrame expression. Words become hashes once; longer runs
combine the hashes of shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.rows import column, keys_small_enough, packed
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Words in a hash that fingerprints are chosen from.
GRAM = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Hashes of the words of a text: digits, letters and all beyond ASCII, A-Z lower-cased; none for null."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def runs(words: str, length: int) -> Column:
    """Hash of every run of ``length`` words, in order; ``words`` names a column of word hashes."""

    def joined(n: int) -> Column:
        if n == 1:
            return F.col(words)
        half = 1 << (n - 1).bit_length() - 1
        return F.zip_with(joined(half), _shifted(joined(n - half), half), lambda a, b: F.xxhash64(a, b))

    return F.slice(joined(length), F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(0)))


def _with_fingerprints(df: DataFrame, span: int) -> DataFrame:
    """Add ``prints``, the fingerprints of the column ``words``, through columns that hold each step once."""
    df = df.withColumn("g", F.zip_with("words", _shifted(F.col("words"), 1), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("g", F.zip_with("g", _shifted(F.col("g"), 2), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("g", F.slice("g", F.lit(1), F.greatest(F.size("words") - GRAM + 1, F.lit(0))))
    # Least over 2, 4, ... neighbours and at last over the whole window; it skips what lies past the end.
    width, window = 1, span - GRAM + 1
    while width < window:
        step = min(width, window - width)
        df = df.withColumn("g", F.zip_with("g", _shifted(F.col("g"), step), lambda a, b: F.least(a, b)))
        width += step
    return df.withColumn("prints", F.array_distinct("g")).drop("g")


def find_passages(documents: DataFrame, items: DataFrame, key: str, text: str = "text", span: int = 10) -> DataFrame:
    """Benchmark passages in each row of ``documents``.

    ``items`` has ``item_id`` and ``text``. A passage is ``span`` consecutive
    words of an item, or all of a shorter one. Returns ``key``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside passages) and ``item_ids`` (sorted as
    text). One row for each row of ``documents``; a null text has no words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.distinct().checkpoint()
    short = sorted(r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < span).distinct().collect())
    lengths = [*short, span]

    source = documents.select(column(key).alias("key"), column(text).cast("string").alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    read = source.select("key", "text_hash", word_list(F.col("text")).alias("words"))

    def prints(df: DataFrame) -> DataFrame:
        """Fingerprints, and every run as long as one of the shorter items."""
        df = _with_fingerprints(df, span)
        return df.withColumn("prints", F.concat("prints", *[runs("words", n) for n in short])) if short else df

    known = prints(items).select(F.explode("prints").alias("print"), F.lit(True).alias("known")).distinct()
    # The number tells repeated rows apart until the next checkpoint fixes them.
    marked = prints(read.withColumn("row", F.monotonically_increasing_id()))
    marked = marked.select("row", "key", "text_hash", F.size("words").alias("n_words"), F.explode_outer("prints").alias("print"))
    marked = marked.join(keys_small_enough(known), "print", "left").groupBy("row", "key", "text_hash", "n_words")
    marked = marked.agg(F.max("known").alias("suspect")).checkpoint()

    suspects = keys_small_enough(marked.where("suspect").select("text_hash").distinct())
    near = source.join(suspects, "text_hash", "left_semi").select("text_hash", word_list(F.col("text")).alias("words"))

    def all_runs(df: DataFrame, *columns: str) -> DataFrame:
        """``(*columns, length, at, run)``: every run that could be a passage."""
        each = [F.struct(F.lit(n).alias("length"), runs("words", n).alias("runs")) for n in lengths]
        df = df.select(*columns, F.size("words").alias("size"), F.explode(F.array(*each)).alias("of"))
        return df.select(*columns, "size", "of.length", F.posexplode("of.runs").alias("at", "run"))

    passages = all_runs(items, "item_id").where((F.col("length") == span) | (F.col("length") == F.col("size")))
    passages = passages.select("item_id", "length", "run").distinct()
    hits = all_runs(near, "text_hash").join(keys_small_enough(passages), ["length", "run"])
    found = hits.groupBy("text_hash").agg(
        F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    # Spans come in order, so each adds what lies beyond the furthest end so far.
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    covered = F.aggregate(
        "spans",
        start,
        lambda a, s: F.struct(
            (a["covered"] + F.greatest(s["end"] - F.greatest(s["at"], a["upto"]), F.lit(0))).alias("covered"),
            F.greatest(s["end"], a["upto"]).alias("upto"),
        ),
        lambda a: a["covered"],
    )
    found = found.select("text_hash", covered.alias("n_hit"), "item_ids")
    return marked.join(found, "text_hash", "left").select(
        F.col("key").alias(key),
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_passages(documents: DataFrame, items: DataFrame, key: str, text: str = "text", span: int = 10) -> DataFrame:
    """``documents`` without the rows that hold a passage of ``items`` (see ``find_passages``)."""
    found = find_passages(documents, items, key, text, span).where("n_hit > 0").select("text_hash").distinct()
    source = documents.select(packed(documents).alias("row"), F.xxhash64(column(text).cast("string")).alias("text_hash"))
    return source.join(keys_small_enough(found.checkpoint()), "text_hash", "left_anti").select("row.*")
