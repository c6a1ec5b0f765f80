"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of every depth up to ``depth``, with
escapes from longer to shorter ones. Its statistics are frozen after training,
so the code length of a text is exact and does not depend on other texts. The
language that codes a text shortest is predicted.

A last tree knows only how frequent single bytes are. In a learned language, the
bytes before help to predict the next one; in gibberish they mislead. So text
that even its best language codes no shorter than single bytes is in none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.context_tree import Scorer, frequent_contexts, gram_counts
from transitflow.llm.ppm import matched_tables
from transitflow.llm.rows import measured
from transitflow.sources.workspace import ensure_checkpoint_dir

#: Prediction for texts without any letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Context trees of the learned languages, compiled to one table."""

    languages: list[str]
    scorer: Scorer | None

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Best language of each text, its probability among the learned ones, and the bits a byte that its contexts save."""
        if self.scorer is None:
            return pa.array([UNDETERMINED] * len(texts), pa.string()), *[pa.array(np.zeros(len(texts)))] * 2
        bits, lengths = self.scorer(texts)
        bits, single = bits[:, :-1], bits[:, -1]
        share = 1 / np.exp2(bits - bits.max(axis=1, keepdims=True)).sum(axis=1)
        best = pa.array(self.languages).take(pa.array(bits.argmax(axis=1)))
        letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        saved = pa.array((bits.max(axis=1) - single) / (lengths + 1))
        return pc.if_else(letters, best, UNDETERMINED), pc.if_else(letters, pa.array(share), 0.0), pc.if_else(letters, saved, 0.0)


def learn_languages(examples: DataFrame, depth: int = 3, symbols: int = 64) -> LanguageModel:
    """Learn from the columns ``lang`` and ``text``; rows with a null in either teach nothing."""
    ensure_checkpoint_dir(examples.sparkSession)
    known = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = frequent_contexts(gram_counts(known.select(F.col("lang").alias("label"), "text"), depth), depth, symbols, 100_000)
    if found is None:
        return LanguageModel([], None)
    tree, counts = found
    tables = [matched_tables(tree, own) for own in counts.values()]
    single = matched_tables(tree, [tree.counts[0], *(np.zeros_like(c) for c in tree.counts[1:])])
    tables.append(single)
    return LanguageModel(list(counts), Scorer(tree, [np.stack(level, axis=-1).astype(np.float32) for level in zip(*tables)]))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``(row, lang_pred, score, saved)`` for every row of ``df``.

    ``score`` is the probability of the prediction among the learned
    languages. ``saved`` is how many bits a byte the language codes the text
    shorter than single bytes do; it is below 0 for gibberish. A null text, or one without a letter, is ``und`` with score 0.
    The whole text is read, whatever its length.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return measured(df, text, lambda texts: shared.value(texts), "lang_pred string, score double, saved double", keep)


def documents_in_known_languages(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` in a learned language, recognised with a probability of at least ``least``.

    Learns from the rows that name their ``lang``; where it is null, the
    prediction takes its place. Without any such row, nothing can be judged
    and all rows stay.
    """
    model = learn_languages(documents)
    if model.scorer is None:
        return documents
    found = identify_languages(documents, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least) & (F.col("saved") > 0))
    named = F.coalesce(F.col("row.lang"), F.col("lang_pred")).alias("lang")
    return found.select(*[named if c == "lang" else F.col("row").getField(c).alias(c) for c in documents.columns])
