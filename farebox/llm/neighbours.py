"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample; each node splits its vectors by the plane
halfway between two random centres. Every vector of the table is then filed in its
leaf of every tree. A query goes down all trees at once through one priority queue,
which always opens the node that lies least far on the wrong side of a plane, until
the leaves found hold enough vectors. All vectors of these leaves are compared with
the query exactly. How many are enough is measured on the sample, by comparing some of
its vectors with all others. In a larger table the nearest vectors lie nearer, so the
same share of it finds at least as many of them.

Equal vectors are searched once and told apart only in the results, so a vector that
a third of the rows share costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import write_and_reload
from farebox.llm.sampling import draw

#: Vectors that the trees are grown on, at most. Leaves grow with the table divided by this.
SAMPLE = 20_000
TREES = 12
LEAF = 48
#: A query's leaves hold so many vectors of the sample at least, and more until this share of
#: the nearest vectors is found for so many queries from the sample.
SEARCH_LEAST = 1500
RECALL = 0.95
TRIALS = 200
#: Vectors of one leaf that one task compares; fuller leaves are dealt to several.
LEAF_PART = 20_000


@dataclass
class Forest:
    """Nodes of all trees; ``low`` and ``high`` are children, or -1 and the leaf's sample count."""

    normals: np.ndarray
    offsets: np.ndarray
    low: np.ndarray
    high: np.ndarray
    roots: list[int]
    enough: int

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        found = np.empty((len(x), len(self.roots)), np.int32)
        for t, root in enumerate(self.roots):
            node = np.full(len(x), root)
            while (inner := np.flatnonzero(self.low[node] >= 0)).size:
                at = node[inner]
                above = np.einsum("ij,ij->i", x[inner], self.normals[at]) > self.offsets[at]
                node[inner] = np.where(above, self.high[at], self.low[at])
            found[:, t] = node
        return found

    def search(self, x: np.ndarray) -> list[list[int]]:
        """The leaves that a query for each row opens."""
        sides, found = x @ self.normals.T - self.offsets, []
        for side in sides:
            queue, leaves, held = [(0.0, root) for root in self.roots], [], 0
            while queue and held < self.enough:
                wrong, node = heapq.heappop(queue)
                if self.low[node] < 0:
                    leaves.append(node)
                    held += self.high[node]
                    continue
                distance = float(side[node])
                heapq.heappush(queue, (max(wrong, -distance), int(self.high[node])))
                heapq.heappush(queue, (max(wrong, distance), int(self.low[node])))
            found.append(leaves)
        return found


def search_enough(forest: Forest, sample: np.ndarray, k: int) -> int:
    """How many vectors a query's leaves must hold to find ``RECALL`` of the ``k`` nearest."""
    enough, k = SEARCH_LEAST, min(k, len(sample) - 1)
    if k < 1:
        return enough
    asked = np.random.default_rng(6).permutation(len(sample))[:TRIALS]
    distance = (sample**2).sum(axis=1) - 2 * sample[asked] @ sample.T
    distance[np.arange(len(asked)), asked] = np.inf
    best = np.argpartition(distance, k - 1, axis=1)[:, :k]
    homes = forest.leaves(sample[best.ravel()]).reshape(len(asked), k, -1)
    while enough < len(forest.roots) * len(sample):
        opened = replace(forest, enough=enough).search(sample[asked])
        if np.mean([np.isin(home, leaves).any(axis=1).mean() for home, leaves in zip(homes, opened)]) >= RECALL:
            break
        enough += enough // 4
    return enough


def grow(sample: np.ndarray, k: int = 10, trees: int = TREES, leaf: int = LEAF, seed: int = 5) -> Forest:
    """Grow the trees for searches of the ``k`` nearest; a node whose vectors a plane can't part stays a leaf."""
    rng, nodes, roots = np.random.default_rng(seed), [], []
    nothing = np.zeros(sample.shape[1])
    for _ in range(trees):
        roots.append(len(nodes))
        nodes.append(None)
        todo = [(roots[-1], np.arange(len(sample)))]
        while todo:
            at, rows = todo.pop()
            nodes[at] = (nothing, 0.0, -1, len(rows))
            if len(rows) <= leaf:
                continue
            some = sample[rng.choice(rows, min(len(rows), 64), replace=False)]
            a, b = some[0], some[1]
            for _ in range(4):
                nearer = ((some - a) ** 2).sum(axis=1) < ((some - b) ** 2).sum(axis=1)
                if nearer.all() or not nearer.any():
                    break
                a, b = some[nearer].mean(axis=0), some[~nearer].mean(axis=0)
            normal = (a - b) / (np.linalg.norm(a - b) or 1.0)
            offset = float(normal @ (a + b) / 2)
            above = sample[rows] @ normal > offset
            if above.all() or not above.any():
                continue
            nodes[at] = (normal, offset, len(nodes), len(nodes) + 1)
            todo += [(len(nodes), rows[~above]), (len(nodes) + 1, rows[above])]
            nodes += [None, None]
    normals, offsets, low, high = zip(*nodes)
    forest = Forest(np.array(normals), np.array(offsets), np.array(low), np.array(high), roots, SEARCH_LEAST)
    return replace(forest, enough=search_enough(forest, sample, k))


def _comparable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components that aren't all zero, as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    )


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries`` (both vec_id, vector): query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance of the vectors as given; ties go to the
    smaller vec_id. A query's own vec_id isn't among its results. Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those of
    another length than most. With fewer vectors than ``k`` all are returned."""
    spark = vectors.sparkSession
    vectors = _comparable(vectors)
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 1
    vectors = vectors.where(F.size("vector") == length)

    # Of equal vectors only the k + 1 smallest ids can be among a query's results.
    low_ids = Window.partitionBy("vector").orderBy("vec_id")
    distinct = write_and_reload(
        vectors.withColumn("n", F.row_number().over(low_ids))
        .where(F.col("n") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")),
        spark,
        "distinct_vectors",
    )
    asked = _comparable(queries).where(F.size("vector") == length)
    groups = asked.groupBy("vector").agg(F.min("vec_id").alias("asked"))

    drawn = draw(distinct.select("vector", F.col("ids")[0].alias("first_id")), "first_id", SAMPLE).toPandas()
    forest = grow(np.array(drawn["vector"].tolist()).reshape(-1, length), k)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=list(forest.leaves(np.stack(batch["vector"].tolist()))))

    def open_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.iloc[lo : lo + 500]
                yield some.assign(leaves=forest.search(np.stack(some["vector"].tolist())))

    filed = distinct.mapInPandas(file, "vector array<double>, ids array<long>, leaves array<int>")
    filed = filed.select("vector", "ids", F.explode("leaves").alias("leaf"))
    opened = groups.mapInPandas(open_leaves, "vector array<double>, asked long, leaves array<int>")
    opened = opened.select("vector", "asked", F.explode("leaves").alias("leaf"))

    # One row per leaf of the forest, whose size is fixed, so it can be broadcast.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_PART).cast("int").alias("parts"))
    filed = filed.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64(F.col("ids")[0]), "parts"))
    opened = opened.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(ask) and len(have):
            x, ids = np.stack(have["vector"].tolist()), have["ids"].tolist()
            lowest = np.array([i[0] for i in ids])
            for query, vector in zip(ask["asked"], ask["vector"]):
                score = np.sqrt(((x - vector) ** 2).sum(axis=1))
                if len(score) > k + 1:
                    close = np.flatnonzero(score <= np.partition(score, k)[k])
                else:
                    close = np.arange(len(score))
                close = close[np.lexsort((lowest[close], score[close]))][: k + 1]
                out += [(query, i, score[row]) for row in close for i in ids[row]]
        return pd.DataFrame(out, columns=["asked", "vec_id", "score"]).astype({"asked": "int64", "vec_id": "int64", "score": "float64"})

    found = (
        opened.select("leaf", F.col("part").cast("long").alias("part"), "asked", "vector")
        .groupBy("leaf", "part")
        .cogroup(filed.select("leaf", "part", "ids", "vector").groupBy("leaf", "part"))
        .applyInPandas(compare, "asked long, vec_id long, score double")
        .groupBy("asked", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")

    members = asked.join(groups, "vector").select(F.col("vec_id").alias("query_id"), "asked")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        members.join(found, "asked")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
