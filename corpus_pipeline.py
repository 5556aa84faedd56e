"""Clean, deduplicate and pack a corpus of documents for training.

``STAGES`` lists the stages in order. Each takes the documents that the stage before
it kept, as read back from its Parquet table, and returns those that it keeps, with
the columns doc_id, text, lang, source and n_chars; the last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import write_and_reload
from farebox.llm import ngram_join, packing, passages, quality_rules, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles."""
    groups = ngram_join.ngram_components(docs, n=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the passages that an earlier one holds; documents left without words go."""
    return passages.without_passages(docs, passages.repeated_passages(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, folder), spark, name.replace(" ", "_"))
    return docs
