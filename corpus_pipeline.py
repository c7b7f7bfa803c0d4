"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept and returns a
DataFrame with the same columns; the last one adds how often each document goes
into the mix.  Documents without an id can't be told apart and are left as they
are by the stages that drop documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.benchmark_leaks import benchmark_leaks
from tabsight.llm.near_duplicates import near_duplicate_classes
from tabsight.llm.quality_classifier import scored_documents
from tabsight.llm.source_mix import mixed_documents
from tabsight.llm.tables import read_table, stored
from tabsight.llm.word_repeats import cut_repeated_passages


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labelled ones, doesn't reject."""
    scores = scored_documents(docs, read_table(spark, base_dir, "labels"), F.lit(True))
    return docs.join(scores.where("score < 0.5"), "doc_id", "left_anti").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    classes = near_duplicate_classes(docs, percent=80)
    return docs.join(classes.where("not kept"), "doc_id", "left_anti").select(docs.columns)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages that stand in the corpus more than once."""
    cut = cut_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of the mix, with ``epochs`` (times taken whole), ``part`` (first words taken once more) and ``taken`` (words in all)."""
    columns = ("text", "lang", "source", "n_chars")
    return mixed_documents(docs, carried=columns).where("taken > 0").select("doc_id", *columns, "epochs", "part", "taken")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", documents_without_repeats),
    ("benchmark_leaks", clean_documents),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the documents in ``base_dir``, each one's result written before the next begins."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
