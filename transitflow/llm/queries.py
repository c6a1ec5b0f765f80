"""Runnable jobs over the text tables of a data folder.

Each job takes ``(spark, data_dir)``, reads its whole table and returns one
digest row for each input row, unless its docstring says otherwise.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm import (
    chat_format,
    collocations,
    dataset_manifest,
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    near_duplicates,
    quality,
    sentence_pieces,
    token_counts,
    url_filter,
    vector_duplicates,
)
from transitflow.sources.tables import load
from transitflow.sources.workspace import run_folder

#: Tokens that a training sequence holds.
TOKEN_LIMIT = 2048
#: Site rules: host with its subdomains, start of the path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _remainder(modulus: int, value: int) -> Column:
    """Whether the checksum of the document's id leaves this remainder; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % modulus == value, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out.

    Columns: doc_id, held_out, lang_pred, score (the prediction's probability).
    """
    documents = load(spark, data_dir, "documents").select("doc_id", _remainder(4, 2).alias("held_out"), "lang", "text")
    model = language_id.learn_languages(documents.where(~F.col("held_out")))
    found = language_id.identify_languages(documents.drop("lang"), model, keep=["doc_id", "held_out"])
    return found.select("row.*", "lang_pred", "score")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is accepted.

    Columns: doc_id, lang, perplexity, highest (its language's limit), repeated
    (share of neighbouring words that stood together before), accepted.
    """
    documents = load(spark, data_dir, "documents").select("doc_id", "lang", "text")
    model = quality.learn_quality(documents, load(spark, data_dir, "labels"))
    return quality.judge_quality(documents, model, keep=["doc_id"]).select("row.*", "perplexity", "highest", "repeated", "accepted")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under models of the six sevenths that are not held out.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    held_out = _remainder(7, 2)
    documents = load(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learn"), "text")
    found = lm_scoring.score_texts(documents, "learn", keep=["doc_id", "held_out"])
    return found.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles, directly or through others.

    Columns: doc_id, n_shingles, component_id (smallest id of the group), kept (whether the document is that one).
    """
    found = near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"), "doc_id", words=4)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer in the folder ``TOKENIZER_DIR``.

    Columns: doc_id, n_bytes, n_tokens, over_limit (more than 2,048 tokens),
    fit_chars (characters of the longest prefix within the limit).
    """
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts.count_tokens(documents, tokenizer, TOKEN_LIMIT, keep=["doc_id"])
    return found.select("row.*", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of each document, sources weighted 5, 2, 1 in turn.

    Columns: doc_id, size (words), source_size and target (of its source), taken.
    """
    documents = load(spark, data_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.document_size(F.col("text")).alias("size"), mixing.document_hash(F.col("doc_id")).alias("place"))
    plan = mixing.mixing_plan(sized)
    mixed = mixing.with_copies(sized, plan, F.col("source"), F.col("place"))
    return mixed.select("row.doc_id", "row.size", "plan.source_size", "plan.target", (F.col("row.size") * F.col("copies")).alias("taken"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the longest of the site rules that fits its URL.

    Columns: page_id, host, path, rule (null without one), verdict.
    """
    pages = load(spark, data_dir, "pages").select(F.col("page_id").alias("key"), "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).withColumnRenamed("key", "page_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back.

    ``turns`` has conv_id, turn, role and text. Columns: conv_id, n_turns,
    turns_sha256 (of role and text of each turn, a line break after both),
    loss_chars and loss_sha256 (of what the assistant says), formatted_chars.
    """
    parts = turns.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    done = chat_format.format_conversations(parts)
    done = done.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the items' ids, joined by commas), contaminated.
    """
    found = decontamination.find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), "doc_id")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def link_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among embeddings of one label with a cosine of at least 0.98.

    Columns: vec_id, n_links, component_id (smallest id of the group), kept (whether the vector is that one).
    """
    found = vector_duplicates.near_duplicate_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove that every document belongs to the dataset, against a copy in which a third of the texts lost its capitals.

    Columns: doc_id, leaf, subroot (of its language), root, proof_sha256 (of the
    siblings from leaf to root), folded_root (from the copy's row), verified.
    """
    documents = load(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(altered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, suspect = (dataset_manifest.leaf_digest(*fields, text) for text in (F.col("text"), copy))
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), suspect.alias("suspect"))
    manifest = dataset_manifest.write_manifest(leaves, run_folder(spark, "dataset_manifest"), "doc_id", "lang", "leaf", keep=["suspect"])
    proofs = dataset_manifest.membership_proofs(spark, manifest)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    folded = dataset_manifest.folded_root(F.col("row.suspect"), F.col("steps"))
    found = proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def code_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge-type SentencePiece model in the folder ``TOKENIZER_DIR``, and decode it again.

    Columns: doc_id, n_tokens (the end id included), ids_sha256 (of the ids,
    joined by spaces), decoded_sha256.
    """
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    found = sentence_pieces.code_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents.

    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    return collocations.find_collocations(load(spark, data_dir, "documents"))
