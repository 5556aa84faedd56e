"""Euler tours of a forest's nodes: positions by list ranking, and sums over subtrees.

A tour enters every node, visits its subtree and leaves it. It is a linked list of two
arcs for each node, entry and exit. Ranking the list gives every arc its position.
Then what lies below a node is what lies between its two arcs, so a running sum over
all positions gives the sums of all subtrees at once, however deep they are.

No step needs a whole subtree, a path or all children of a node in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small, write_and_reload

#: Arcs that a task links up at a time.
CHUNK = 1 << 20
#: Positions of a block of the running sum.
BLOCK = 1 << 16
END = -1


def _shorten(ids: np.ndarray, following: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Join the stretches ``ids`` that follow each other; each then has its first one as head, at some offset."""
    order = np.argsort(ids)
    ids, following, size = ids[order], following[order], size[order]
    at = np.minimum(np.searchsorted(ids, following), len(ids) - 1)
    inside = np.flatnonzero(ids[at] == following)
    head, offset = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    head[at[inside]], offset[at[inside]] = inside, size[inside]
    while not np.array_equal(further := head[head], head):
        offset += offset[head]
        head = further
    tails = np.setdiff1d(np.arange(len(ids)), inside, assume_unique=True)
    after, total = np.full(len(ids), END), np.zeros(len(ids), np.int64)
    after[head[tails]] = following[tails]
    total[head[tails]] = offset[tails] + size[tails]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, ids[head], offset, after, total)], ["id", "head", "offset", "next", "size"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK:
            yield _shorten(*(np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(3)))
            held = []
    if sum(b.num_rows for b in held):
        yield _shorten(*(np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(3)))


def list_positions(arcs: DataFrame) -> DataFrame:
    """``id`` and ``position`` (from 0) of the arcs of one linked list (id, next; -1 ends it).

    Tasks join the arcs they hold into stretches and pass on only these. The first time,
    arcs of similar id are together. Later about every second stretch is sent to the one
    that follows it, so at least a quarter of the rest is joined each time, until one
    stretch is left. Then positions are handed back, from the last step to the first."""
    spark = arcs.sparkSession
    dealt = arcs.select("id", "next", F.lit(1).cast("long").alias("size")).repartitionByRange("id")
    steps = []
    while True:
        found = write_and_reload(
            dealt.mapInArrow(_stretches, "id long, head long, offset long, next long, size long"), spark, "tour_stretches"
        )
        steps.append(found)
        heads = found.where("id = head").select("id", "next", "size")
        left = heads.count()
        if left <= 1:
            break
        salt = len(steps)

        def stays(arc: str):
            return F.xxhash64(arc, F.lit(salt)) % 2 == 0

        place = F.when(~stays("id") & stays("next") & (F.col("next") != END), F.col("next")).otherwise(F.col("id"))
        dealt = heads.repartition(1) if left <= CHUNK // 16 else heads.repartition(place)
    positions = steps.pop().select("id", F.col("offset").alias("position"))
    for found in reversed(steps):
        known = broadcast_if_small(positions.select(F.col("id").alias("head"), "position"))
        joined = found.join(known, "head").select("id", (F.col("position") + F.col("offset")).alias("position"))
        positions = write_and_reload(joined, spark, "tour_positions")
    return positions


def _siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (parent, node) in order, the next node with the same parent, as far as this task sees it."""
    part, held = TaskContext.get().partitionId(), (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def rows(parent: np.ndarray, node: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
        part_of = np.full(len(node), part)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (part_of, parent, node, following)], ["part", "parent", "node", "sibling"])

    for batch in batches:
        parent, node = (np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("parent", "node")))
        if len(node):
            yield rows(parent[:-1], node[:-1], np.where(parent[:-1] == parent[1:], node[1:], END))
            held = parent[-1:], node[-1:]
    yield rows(*held, np.full(len(held[0]), END))


def next_siblings(nodes: DataFrame) -> DataFrame:
    """``parent``, ``node`` and ``sibling``, the next larger child of the same parent or -1, for all nodes with a parent.

    Nodes are sorted over all tasks, so that the children of one node can be shared out.
    Where they are, the last child of a task is told the first one of the next."""
    spark = nodes.sparkSession
    ordered = nodes.select("parent", "node").where("parent is not null").repartitionByRange("parent", "node")
    found = write_and_reload(
        ordered.sortWithinPartitions("parent", "node").mapInArrow(_siblings, "part long, parent long, node long, sibling long"),
        spark,
        "tour_siblings",
    )
    ends = F.struct("parent", "node")
    edges = found.groupBy("part").agg(F.min(ends).alias("first"), F.max(ends).alias("last")).orderBy("part").collect()
    joints = [(a["last"]["node"], b["first"]["node"]) for a, b in zip(edges, edges[1:]) if a["last"]["parent"] == b["first"]["parent"]]
    over = F.broadcast(spark.createDataFrame(joints, "node long, over long"))
    return found.join(over, "node", "left").select("parent", "node", F.coalesce("over", "sibling").alias("sibling"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node``, ``n_children``, ``n_leaves`` and the sum of each of ``values`` over the node's subtree, itself included.

    ``nodes`` has the columns node (distinct longs from 0 on), parent (null for the one
    root) and ``values`` (longs)."""
    spark = nodes.sparkSession
    siblings = write_and_reload(next_siblings(nodes), spark, "tour_children")
    children = siblings.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min("node").alias("child"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = write_and_reload(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")), spark, "tour_nodes")

    # Node n is entered by arc 2n and left by arc 2n + 1.
    entries = nodes.select((F.col("node") * 2).alias("id"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("next"))
    up = F.when(F.col("sibling") == END, F.col("parent") * 2 + 1).otherwise(F.col("sibling") * 2)
    exits = siblings.select((F.col("node") * 2 + 1).alias("id"), up.alias("next"))
    last = nodes.where("parent is null").select((F.col("node") * 2 + 1).alias("id"), F.lit(END).cast("long").alias("next"))
    positions = list_positions(entries.unionByName(exits).unionByName(last))

    summed = ["leaf", *values]
    arcs = (
        positions.select(F.shiftright("id", 1).alias("node"), (F.col("id") % 2).alias("leaving"), "position")
        .join(nodes.select("node", *summed), "node")
        .select("node", "leaving", "position", *(F.when(F.col("leaving") == 0, F.col(v)).otherwise(0).alias(v) for v in summed))
        .withColumn("block", F.floor(F.col("position") / BLOCK))
    )
    arcs = write_and_reload(arcs, spark, "tour_arcs")
    blocks = arcs.groupBy("block").agg(*(F.sum(v).alias(f"{v}_before") for v in summed))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", *(F.coalesce(F.sum(f"{v}_before").over(earlier), F.lit(0)).alias(f"{v}_before") for v in summed))
    within = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = arcs.join(broadcast_if_small(blocks), "block").select(
        "node", "leaving", *(F.col(v).alias(f"{v}_own") for v in summed), *((F.sum(v).over(within) + F.col(f"{v}_before")).alias(v) for v in summed)
    )
    # From the entry to the exit, and the node's own value, which the entry has counted already.
    below = [F.sum(F.when(F.col("leaving") == 1, F.col(v)).otherwise(F.col(f"{v}_own") - F.col(v))).alias(v) for v in summed]
    return running.groupBy("node").agg(*below).join(nodes.select("node", "n_children"), "node").withColumnRenamed("leaf", "n_leaves")
