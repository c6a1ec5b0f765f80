"""Phrases whose words stand together more often than chance explains.

Every word starts one window of the longest phrase length, padded where its
piece of text ends. Only these windows are counted. A phrase is the start of
the windows at its occurrences, so sums over ever shorter starts (``ROLLUP``)
give the counts of all phrases, of single words and of the whole text.

A phrase is at most as frequent as each pair of neighbours in it. Windows are
therefore cut at pairs below the least count, which changes no phrase that
reaches it and leaves few distinct windows to shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.llm.rows import column, keys_small_enough
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Characters that end a piece of text; phrases do not cross them.
PIECE_ENDS = "[.,;:!?\\x0A-\\x0D]"
BLANKS = "[ \\t]+"
#: Parts that rank their own phrases before a group's best are put in order.
RANK_PARTS = 64


def word_windows(df: DataFrame, text: str, group: str, longest: int) -> DataFrame:
    """``(lang, w1 .. wn)`` for every word and the words after it in its piece, null after the end."""
    lower = F.translate(column(text).cast("string"), ascii_uppercase, ascii_lowercase)
    lang = F.coalesce(column(group).cast("string"), F.lit("und"))
    pieces = df.select(lang.alias("lang"), F.explode(F.split(lower, PIECE_ENDS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", BLANKS), "").alias("words"))
    starts = words.select("lang", "words", F.posexplode("words").alias("at", "w1"))
    return starts.select("lang", "w1", *[F.get("words", F.col("at") + k).alias(f"w{k + 1}") for k in range(1, longest)])


def _cut_at_rare_pairs(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """The windows, padded from the first pair of neighbours on that occurs fewer than ``least`` times.

    Pairs are compared by a 64-bit hash: a clash can only leave a window longer.
    """

    def pair(k: int) -> Column:
        return F.xxhash64("lang", f"w{k - 1}", f"w{k}")

    counts = windows.where("w2 is not null").groupBy(pair(2).alias("pair")).count()
    frequent = keys_small_enough(counts.where(F.col("count") >= least).select("pair").checkpoint())
    for k in range(2, longest + 1):
        known = F.col(f"w{k - 1}").isNotNull() & F.col("pair").isNotNull()
        windows = windows.join(frequent, pair(k) == F.col("pair"), "left").withColumn(f"w{k}", F.when(known, F.col(f"w{k}"))).drop("pair")
    return windows


def phrase_counts(df: DataFrame, text: str, group: str, longest: int = 5, least: int = 100) -> DataFrame:
    """``(lang, words, n)``: occurrences of every phrase of up to ``longest`` words that has ``least`` or more.

    The row without words holds the number of all words of a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [f"w{k}" for k in range(1, longest + 1)]
    windows = _cut_at_rare_pairs(word_windows(df, text, group, longest), longest, least).groupBy("lang", *names).count()
    sums = windows.rollup("lang", *names).agg(F.sum("count").alias("n"), (longest - F.bit_count(F.grouping_id())).alias("kept"))
    found = sums.select("lang", F.array_compact(F.array(*names)).alias("words"), "n", "kept")
    # Sums over padding have fewer words than columns kept.
    return found.where((F.size("words") == F.col("kept")) & ((F.col("n") >= least) | (F.col("kept") == 0))).drop("kept")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def association(a: Column, n: Column, l: Column, r: Column) -> Column:
    """``floor(1000 * a * n / (l * r))`` without rounding, for products of up to 38 digits."""
    a, n, l, r = (c.cast("decimal(38,0)") for c in (a, n, l, r))
    return F.call_function("div", F.lit(1000).cast("decimal(38,0)") * a * n, l * r)


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with the cut that scores lowest, the first among equals."""
    parts = counts.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("part"), F.col("n").alias("f"))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    cuts = counts.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", _phrase(F.col("words")).alias("phrase"), "words", "a", "k",
        _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        _phrase(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"),
    )
    cuts = cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    cut = F.struct(association(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r", "a", "n", "words")
    return cuts.groupBy("lang", "phrase").agg(F.min(cut).alias("cut")).select("lang", "phrase", "cut.*")


def _without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that do not lie inside a longer one with at least ``share`` percent of their occurrences."""
    size = F.size("words")
    starts = phrases.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("start"))
    # The whole phrase is no part of itself.
    longest = F.least(size - F.col("start") + 1, size - 1)
    inner = starts.select("lang", "words", "a", "start", F.explode(F.sequence(F.lit(2), longest)).alias("length"))
    inner = inner.select("lang", _phrase(F.slice("words", F.col("start"), F.col("length"))).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    found = phrases.join(around, ["lang", "phrase"], "left")
    return found.where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a"))).drop("around")


def find_collocations(
    df: DataFrame, text: str = "text", group: str = "lang", longest: int = 5, least: int = 100, share: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each group: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, and
    ``n`` all words of the group. ``score`` is 1000 times how much more often the
    parts meet than if they were independent. Equal scores go by ``a``, then by
    phrase. A null group is ``und``; null and empty texts have no words; repeated
    rows count again.
    """
    counts = phrase_counts(df, text, group, longest, least).checkpoint()
    best = _without_parts(_scored(counts), share).withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANK_PARTS)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
