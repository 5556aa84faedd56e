"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns is a node. A node is known by a running hash of
its turns, so no text is moved and no conversation has to fit into one task: turns are
sorted over all tasks, and where a conversation goes on in the next task, that one is
told the hash so far. Sums over subtrees come from an Euler tour (see ``tours``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import write_and_reload
from farebox.llm.tours import subtree_sums
from farebox.llm.words import mix, powers

#: Two running hashes of 64 bits; a conversation's turn k counts times the base to the power of k.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Conversation ids that are joined into one row before their digest is taken.
IDS_PER_ROW = 10_000


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth, running hashes and own share of each turn, counted from the conversation's first turn in this task."""
    part, last, depth, sums = TaskContext.get().partitionId(), None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        opens = np.concatenate([[True], conv[1:] != conv[:-1]])
        begin = np.maximum.accumulate(np.where(opens, np.arange(len(conv)), 0))
        if conv[0] != last:
            depth, sums = 0, [0, 0]
        going_on = begin == 0
        place = np.arange(len(conv)) - begin + 1 + np.where(going_on, depth, 0)
        columns = {"part": np.full(len(conv), part), "depth": place}
        for k, base in enumerate(_BASES):
            power = powers(base, int((place - np.where(going_on, depth, 0)).max()))
            share = mix(batch.column(f"turn_{k}").to_numpy().view(np.uint64)) * power[place - np.where(going_on, depth, 0)]
            share[going_on] *= np.uint64(pow(base, depth, 2**64))
            total = np.concatenate([[np.uint64(0)], np.cumsum(share, dtype=np.uint64)])
            running = total[1:] - total[begin] + np.where(going_on, np.uint64(sums[k]), np.uint64(0))
            columns |= {f"prefix_{k}": running.view(np.int64), f"share_{k}": share.view(np.int64)}
            sums[k] = int(running[-1])
        last, depth = conv[-1], int(place[-1])
        rest = [c for c in batch.schema.names if c not in ("turn_0", "turn_1")]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns.values()), *(batch.column(c) for c in rest)], [*columns, *rest])


def _carries(ends: list) -> dict[int, tuple[int, int, list[int]]]:
    """Per task whose first conversation began earlier: that conversation, and its depth and hashes so far."""
    carries, now = {}, (None, 0, [0, 0])
    for row in ends:
        conv, depth, sums = row["last"]["conv_id"], row["last"]["depth"], [row["last"][f"prefix_{k}"] for k in (0, 1)]
        if row["first"] == now[0]:
            carries[row["part"]] = now
            if conv == now[0]:
                sums = [(s + pow(b, now[1], 2**64) * x) % 2**64 for s, b, x in zip(now[2], _BASES, sums)]
                depth += now[1]
        now = (conv, depth, sums)
    return carries


def numbered_turns(turns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their ``depth`` (from 1) in their conversation, and hashes of all up to them.

    Turns come by ``turn``, null first; those of equal number in an order that depends only on
    their content. ``prefix_0`` and ``prefix_1`` stand for the turns up to this one,
    ``before_0`` and ``before_1`` for those before it. Null roles and texts count as empty,
    rows without conv_id are left out. ``keep`` names columns to carry along."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(k), role, text).alias(f"turn_{k}") for k in (0, 1)]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *hashes, F.octet_length(text).alias("n_bytes"), *keep)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "turn_0", "turn_1"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn")
    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("turn_0", "turn_1"))
    schema = f"part long, depth long, prefix_0 long, share_0 long, prefix_1 long, share_1 long, {rest}"
    found = write_and_reload(rows.mapInArrow(_prefixes, schema), spark, "turn_prefixes")
    ends = found.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "prefix_0", "prefix_1")).alias("last")
    )
    carries = _carries(ends.orderBy("part").collect())

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, conv = batch.column("part").to_numpy(), batch.column("conv_id").to_numpy()
            depth = batch.column("depth").to_numpy().copy()
            prefix = [batch.column(f"prefix_{k}").to_numpy().view(np.uint64).copy() for k in (0, 1)]
            share = [batch.column(f"share_{k}").to_numpy().view(np.uint64).copy() for k in (0, 1)]
            for part in np.unique(parts).tolist():
                if part not in carries:
                    continue
                began, before, sums = carries[part]
                late = (parts == part) & (conv == began)
                depth[late] += before
                for k, base in enumerate(_BASES):
                    factor = np.uint64(pow(base, before, 2**64))
                    share[k][late] *= factor
                    prefix[k][late] = prefix[k][late] * factor + np.uint64(sums[k] % 2**64)
            hashes = [x.view(np.int64) for k in (0, 1) for x in (prefix[k], prefix[k] - share[k])]
            kept = [batch.column(c) for c in ("conv_id", "n_bytes", *keep)]
            yield pa.RecordBatch.from_arrays([pa.array(depth), *map(pa.array, hashes), *kept], names)

    names = ["depth", "prefix_0", "before_0", "prefix_1", "before_1", "conv_id", "n_bytes", *keep]
    schema = f"depth long, prefix_0 long, before_0 long, prefix_1 long, before_1 long, {rest}"
    return found.mapInArrow(carry, schema)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of neighbouring rows of one node as one text with commas, ``IDS_PER_ROW`` at most."""
    for batch in batches:
        keys = [batch.column(f"prefix_{k}").to_numpy() for k in (0, 1)]
        ids = batch.column("conv_id").to_numpy()
        new = np.flatnonzero(np.concatenate([[True], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])])) if len(ids) else ids
        cuts = np.unique(np.concatenate([new, np.arange(0, len(ids), IDS_PER_ROW)])).astype(np.int64)
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(k[cuts]) for k in keys), pa.array(ids[cuts]), pa.array(texts, pa.string())], ["prefix_0", "prefix_1", "conv_id", "ids"]
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read in order, so that a node's ids are never held together."""
    node, digest, done = None, None, []
    names = ["prefix_0", "prefix_1", "ends_sha256"]
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("prefix_0", "prefix_1", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if len(done) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
            done = []
    if node:
        done.append((*node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending conv_ids for each prefix of ``ends`` (prefix_0, prefix_1, conv_id)."""
    keys, order = ["prefix_0", "prefix_1"], ["prefix_0", "prefix_1", "conv_id"]
    rows = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.mapInArrow(_joined_ids, "prefix_0 long, prefix_1 long, conv_id long, ids string")
    rows = rows.repartition(*keys).sortWithinPartitions(*order)
    return rows.mapInArrow(_digests, "prefix_0 long, prefix_1 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree over ``turns`` (conv_id, turn, role, text).

    One row per node, the root without turns included: conv_id (the smallest of the
    conversations that start with the node's turns), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (bytes that needn't be stored again in its subtree: each node's last text
    times its conversations but one) and ends_sha256 (over the conversations that end here).
    ``conversations`` (conv_id) adds conversations that have no turns. Turns are ordered, and
    nulls read, as in ``numbered_turns``; a repeated row is one more turn. Without any
    conversation the tree is empty."""
    spark = turns.sparkSession
    steps = write_and_reload(numbered_turns(turns), spark, "trie_steps")
    keys = ["prefix_0", "prefix_1"]
    none = [F.lit(0).cast("long").alias(k) for k in keys]
    begun = steps.where("depth = 1").select("conv_id")
    turnless = steps.select("conv_id").where("false")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        turnless = write_and_reload(every.join(begun, "conv_id", "left_anti"), spark, "trie_turnless")

    root = begun.unionByName(turnless).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(*none, F.lit(0).cast("long").alias("depth"), "n_convs", "conv_id", F.lit(0).alias("n_bytes"), *(F.lit(None).cast("long").alias(f"before_{k}") for k in (0, 1)))
    nodes = steps.groupBy(*keys, "depth").agg(
        F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("conv_id", "n_bytes", "before_0", "before_1"))
    )
    nodes = nodes.unionByName(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    nodes = write_and_reload(nodes.withColumn("node", F.monotonically_increasing_id()), spark, "trie_nodes")

    parents = nodes.select(*(F.col(f"prefix_{k}").alias(f"before_{k}") for k in (0, 1)), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["before_0", "before_1"], "left").withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_bytes"))
    nodes = write_and_reload(nodes, spark, "trie_parents")
    sums = subtree_sums(nodes.select("node", "parent", "saved_tokens"), ["saved_tokens"])

    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *keys)).alias("end")).select("conv_id", *(f"end.{k}" for k in keys))
    digests = end_digests(ends.unionByName(turnless.select("conv_id", *none)))
    return (
        nodes.drop("saved_tokens")
        .join(sums, "node")
        .join(digests, keys, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
