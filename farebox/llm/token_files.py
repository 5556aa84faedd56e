"""Token counts of the documents in flat token files.

Such a file is a chain of token ids of fixed width, each document closed by a
separator id, with no index. Spark reads the files and cuts them into blocks; each
block is searched for separators as one array. Where a document began before its
block, the last separator before the block says how long it is; a running maximum
over the block ends (a prefix scan) gives that for every block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tokens import encoder
from farebox.llm.words import slices

#: Stored ids are vocabulary ids plus 2; 0 is free and 1 ends a document.
SEPARATOR = 1
RESERVED = 2
#: Bytes of a block; a multiple of every token width.
BLOCK_BYTES = 4 << 20


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write each text's ids as unsigned 16-bit numbers, and the separator after each text.

    Spark's text writer puts its line separator after every row. The bytes of id 1,
    01 00, are valid UTF-8 and so can be that separator; the ids pass as raw bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = encoder(tokenizer).encode(batch.column("text").to_pylist(), 0)
            raw = [(ids[:-1] + RESERVED).astype("<u2").tobytes() for ids in found]
            yield pa.RecordBatch.from_arrays([pa.array(raw, pa.binary())], ["ids"])

    rows = docs.select("text").mapInArrow(run, "ids binary")
    rows.selectExpr("cast(ids as string) as value").write.option("lineSep", "\x01\x00").text(path)


def document_token_counts(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document of the files under ``path``: file, document (from 0), first_token, n_tokens, closed.

    Separators count for no document; two in a row enclose an empty one. Tokens
    after the last separator are a document that isn't closed. A file without
    tokens has no documents; bytes at the end that make no whole token are ignored.
    A file holds at most 2 GB, which is Spark's limit for one binary value."""
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for block, raw in zip(batch.column("block").to_pylist(), batch.column("content")):
                buffer = raw.as_buffer()
                tokens = np.frombuffer(buffer, dtype, len(buffer) // width)
                ends.append(np.flatnonzero(tokens == separator) + block * (block_bytes // width))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file", "tokens", "block")), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "tokens", "block", "ends"],
            )

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    blocks = files.select(
        F.col("path").alias("file"),
        F.floor(F.col("length") / width).alias("tokens"),
        F.explode(F.sequence(F.lit(0), ((F.col("length") - 1) / block_bytes).cast("int"))).alias("block"),
        "content",
    ).withColumn("content", F.expr(f"substring(content, block * {block_bytes} + 1, {block_bytes})"))
    found = blocks.mapInArrow(search, "file string, tokens long, block int, ends array<long>")

    in_order = Window.partitionBy("file").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    stitched = (
        found.withColumn("last", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)))
        .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
        .withColumn("final", F.lead("block").over(in_order).isNull())
    )
    # An end of the last block that no separator marks closes the last document.
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("last"))
    open_end = F.when(F.col("final") & (last_end < F.col("tokens") - 1), F.array("tokens")).otherwise(F.array().cast("array<long>"))
    stitched = stitched.withColumn("closed", F.size("ends")).withColumn("ends", F.concat("ends", open_end))
    pairs = F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array("last"), F.slice("ends", 1, F.size("ends"))).alias("before"))
    rows = stitched.select("file", "documents", "closed", F.posexplode(pairs).alias("at", "pair")).where("pair.end is not null")
    return rows.select(
        "file",
        (F.col("documents") + F.col("at")).alias("document"),
        (F.col("pair.before") + 1).alias("first_token"),
        (F.col("pair.end") - F.col("pair.before") - 1).alias("n_tokens"),
        (F.col("at") < F.col("closed")).alias("closed"),
    )
