"""Training corpus from raw documents: five stages, each a table in and a table out.

    spark-submit corpus_pipeline.py <folder with the tables> <output>

Every stage takes the documents that the one before it kept. Its result is
written before the next stage reads it, so a lost executor repeats part of one
stage only.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from transitflow.llm import decontamination, language_id, mixing, near_duplicates, quality
from transitflow.sources.tables import load
from transitflow.sources.workspace import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text predicts badly."""
    return quality.good_documents(docs, load(spark, sf_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; name the language where it is missing."""
    return language_id.documents_in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.without_passages(docs, load(spark, sf_dir, "benchmark"), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; ``copies`` says how often to repeat each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = load(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
