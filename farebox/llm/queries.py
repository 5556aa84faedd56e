"""Jobs of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import work_dir
from farebox.llm import (
    infill,
    language,
    neighbours,
    ngram_join,
    packing,
    passages,
    quality_rules,
    secret_scan,
    segmentation,
    token_files,
    toxicity,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int):
    """The fold, of ``n``, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_start",
        "worst_length",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 %."""
    return ngram_join.ngram_components(_table(spark, folder, "documents"), n=3, percent=90)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), keep_ids=False)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written into web archives and read back."""
    path = work_dir(spark, "warc")
    warc.write_pages(_table(spark, folder, "pages"), path)
    page = r"^<urn:page:(-?\d+)>$"
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{page}', 1) as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{page}', 1) as long)").alias("refers_to"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The four best segmentations of every document into pieces."""
    return segmentation.best_segmentations(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), n=4)


def token_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, counted in flat token files that hold all of them."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return token_files.document_token_counts(spark, path, token_files.SEPARATOR)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    return found.select(
        "doc_id",
        *map(count, secret_scan.PATTERN_KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, by its digest, and the digest of the text restored from it."""
    made = infill.fill_in_middle(_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infill.original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
