"""Similarity join of texts on their word n-grams, with prefix trees.

Each text is the set of its distinct word n-grams. Two texts link when the
Jaccard similarity of their sets reaches the threshold.

1. Texts with equal sets form one class; only classes are compared.
2. The sets are seen as paths of prefix trees under several global orders of the
   n-grams. The first three n-grams of a path name a subtree. Sets that meet in a
   subtree under any order belong to one block. Two sets at a similarity of 0.9
   part within three steps under one order with probability 0.27, under all 16
   with less than 1e-9.
3. Each block stores its sets in one prefix tree, commonest n-grams first, and
   walks it once for all its sets together: overlaps counted on a shared path
   count for every set below it, and a subtree is left as soon as the n-grams
   that remain can't bring any pair to the threshold.
4. The links are merged into components.

A block with more n-grams than ``TILE_NGRAMS`` is cut into parts, and every two
parts are joined on their own, so that no task holds more than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import broadcast_if_small, write_and_reload
from farebox.llm.graph import connected_components
from farebox.llm.words import Words, mix, ngram_sets, slices

ORDERS = 16
DEPTH = 3
TILE_NGRAMS = 1_500_000
#: Up to so many ids are sent to every executor to pick their texts; more are joined by a shuffle.
BROADCAST_NODES = 500_000
_FACTORS = np.random.default_rng(7).integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def subtree_keys(grams: np.ndarray) -> np.ndarray:
    """For each global order the subtree, three steps deep, that holds the set."""
    ranks = grams[None, :] * _FACTORS[:, None]
    ranks ^= ranks >> np.uint64(31)
    if ranks.shape[1] > DEPTH:
        ranks = np.partition(ranks, DEPTH - 1, axis=1)[:, :DEPTH]
    ranks.sort(axis=1)
    keys = np.arange(ORDERS, dtype=np.uint64)
    for k in range(ranks.shape[1]):
        keys = mix(keys * np.uint64(31) + ranks[:, k])
    return keys.view(np.int64)


def _describe(n: int):
    """doc_id, size and digest of the set, and its subtree under each order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ngram_sets(Words(batch.column("text")), n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                    pa.array([subtree_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
            )

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ngram_sets(Words(batch.column("text")), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "grams"]
            )

    return run


def blocks_of(met: DataFrame) -> DataFrame:
    """``node`` and ``block`` of the nodes that share a ``key``, directly or through others."""
    lowest = met.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    blocks = connected_components(met.join(lowest, "key").select("node", "low"))
    return blocks.withColumnRenamed("component", "block")


def similar_components(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that link with another set of their block.

    ``sets`` has one row (node, grams) per node, grams being the sorted 64-bit
    hashes as bytes; ``blocks`` says which block each node is in."""
    placed = write_and_reload(sets.join(blocks, "node"), sets.sparkSession, "block_sets")
    parts = placed.groupBy("block").agg(
        F.ceil(F.sum(F.length("grams")) / F.lit(8 * TILE_NGRAMS)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), "parts")
    tiles = (
        placed.join(parts, "block")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("block", F.least(part, "other").alias("tile_a"), F.greatest(part, "other").alias("tile_b"), "node", "grams")
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        ids, first = np.unique(tile.column("node").to_numpy(), return_index=True)
        grams = tile.column("grams").combine_chunks()
        sets = [np.frombuffer(grams[i].as_buffer(), np.uint64) for i in first.tolist()]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        ids, sets, sizes = ids[order], [sets[i] for i in order], sizes[order]
        # Sets further apart in size than the threshold allows never link.
        cuts = [0, *(np.flatnonzero(percent * sizes[1:] > 100 * sizes[:-1]) + 1).tolist(), len(ids)]
        links = []
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                links += tree_links(ids[lo:hi], sets[lo:hi], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return connected_components(tiles.groupBy("block", "tile_a", "tile_b").applyInArrow(join_tile, "a long, b long"))


def tree_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (id, smaller id) that connect all sets joined by chains of similar pairs.

    Pairs are similar when ``100 * intersection >= percent * union``. Links that
    would close a circle are left out: they add nothing to the components."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    total = 100 + percent
    if len(sets) == 2:
        # Two sets need no tree.
        overlap = len(np.intersect1d(*sets, assume_unique=True))
        near = total * overlap >= percent * (len(sets[0]) + len(sets[1]))
        return [(int(ids[1]), int(ids[0]))] if near else []
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An n-gram of a single set can't add to an overlap; the others are ranked, commonest first.
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(grams))
    shared = count[place] > 1
    by_rank = np.lexsort((owner[shared], rank[place[shared]]))
    holders = owner[shared][by_rank]
    bounds = np.searchsorted(rank[place[shared]][by_rank], np.arange((count > 1).sum() + 1))
    by_set = np.lexsort((rank[place[shared]], owner[shared]))
    cuts = np.searchsorted(owner[shared][by_set], np.arange(len(sets) + 1))
    tokens = rank[place[shared]][by_set]
    paths = [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
    sizes = np.array([len(s) for s in sets])
    # Sorted as byte strings of big-endian ranks, sets that share a path stand together.
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())

    label, links = np.arange(len(sets)), []

    def link(i: int, near: np.ndarray) -> None:
        for other in np.unique(label[near]):
            if other != label[i]:
                low, high = sorted((int(other), int(label[i])))
                links.append((int(ids[high]), int(ids[low])))
                label[label == high] = low

    # Neighbours in the tree share the most; linking them first joins most of a large group.
    for i, j in zip(walk, walk[1:]):
        if total * len(np.intersect1d(paths[i], paths[j], assume_unique=True)) >= percent * (sizes[i] + sizes[j]):
            link(j, np.array([i]))
    # Every pair of different groups is met from its smaller group, so the largest needs no walk.
    group = label.copy()
    members = np.bincount(group, minlength=len(sets))
    walk.sort(key=lambda i: (members[group[i]], group[i]))
    last = np.flatnonzero(group[walk] != group[walk[-1]])
    walk = walk[: last[-1] + 1] if len(last) else []

    overlap = np.zeros((max(map(len, paths), default=0) + 1, len(sets)), np.int32)
    above, left_at, left_length = np.zeros(0, np.int64), None, 0
    for i in walk:
        path = paths[i]
        n = min(len(above), len(path))
        differ = np.flatnonzero(above[:n] != path[:n])
        depth = int(differ[0]) if len(differ) else n
        above = path
        if left_at is not None and depth >= left_at:
            if len(path) <= left_length and sizes[i] >= left_size:
                continue
            depth = left_at
        left_at = None
        need = percent * (sizes + sizes[i])
        need[i] = np.iinfo(np.int64).max
        for d in range(depth, len(path)):
            if d % 8 == 0 and not np.any(total * (overlap[d].astype(np.int64) + len(path) - d) >= need):
                left_at, left_length, left_size = d, len(path), sizes[i]
                break
            row = overlap[d + 1]
            row[:] = overlap[d]
            row[holders[bounds[path[d]] : bounds[path[d] + 1]]] += 1
        else:
            link(i, np.flatnonzero(total * overlap[len(path)].astype(np.int64) >= need))
    return links


def ngram_components(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document's own included. Words are runs of characters other than blanks, A-Z
    in lower case. A text of fewer than ``n`` words has one n-gram, all its words.
    A text that is null or has no words has no n-grams and links with nothing,
    not even with another such text. Other columns of ``docs`` are ignored."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    digest = ["n_shingles", "digest_a", "digest_b"]
    described = write_and_reload(
        docs.mapInArrow(_describe(n), "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"),
        spark,
        "ngram_sets",
    )
    classes = write_and_reload(
        described.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id")), spark, "ngram_classes"
    )

    # Classes that meet in a subtree under some order, and their sets.
    firsts = described.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    blocks = blocks_of(firsts.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")))
    wanted = broadcast_if_small(blocks.select(F.col("node").alias("doc_id")), BROADCAST_NODES)
    sets = docs.join(wanted, "doc_id").mapInArrow(_sets(n), "node long, grams binary")
    components = similar_components(sets, blocks, percent)

    classes = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    classes = classes.select(*digest, F.coalesce("component", "first_id").alias("component_id"))
    return described.join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
