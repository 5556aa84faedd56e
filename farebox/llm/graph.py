"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import write_and_reload

#: Links that a task merges at a time.
CHUNK = 1 << 20


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one that the links ``u[i]``-``v[i]`` reach from it."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u) :]
    label = np.arange(len(nodes))
    while len(a):
        x, y = label[a], label[b]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links (u, v) of a task by stars, ``CHUNK`` at a time.

    In sorted rows, the links of one ``u`` meet even where a chunk ends between them."""
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return stars(*(np.concatenate([h[k] for h in held]) for k in (0, 1)))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append((batch.column("u").to_numpy(), batch.column("v").to_numpy()))
        size += batch.num_rows
        if size >= CHUNK:
            last = held[-1][0][-1]
            u, v = merged()
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
            held, size = [(u[u == last], v[u == last])], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of longs; their order, repeats, nulls and links of
    a node to itself don't matter. Tasks merge the links that they read into stars, so
    that even a node with very many links has few left. Where stars still overlap,
    the links of each node are brought together by a shuffle, tied to the smallest node
    around their centre, and merged again. Every step is written as a table, which ends
    its lineage."""
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).where("u <> v")
    while True:
        edges = write_and_reload(edges, spark, "links")
        edges = write_and_reload(edges.mapInArrow(_merge, "u long, v long"), spark, "stars")
        around = edges.unionByName(edges.select(F.col("v").alias("u"), "v"))
        lowest = around.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"), F.max("v").alias("high"))
        lowest = write_and_reload(lowest, spark, "lowest")
        if lowest.where("component < high").isEmpty():
            return lowest.drop("high")
        centres = lowest.where("component < node").select(F.col("node").alias("v"), "component")
        edges = edges.join(centres, "v", "left").select("u", F.coalesce("component", "v").alias("v"))
        edges = edges.repartition("u").sortWithinPartitions("u").mapInArrow(_merge, "u long, v long")
