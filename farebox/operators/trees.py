"""Importances of features from forests of classification trees without depth limit.

Spark counts the training rows per distinct feature row and class. Features that
describe a day have as many distinct rows as there are days, however many taps are
behind them, so each tree then fits into one task, and the trees are grown in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import ship_code_with_tasks


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows, for class counts along the last axis."""
    total = counts.sum(axis=-1)
    return total - (counts**2).sum(axis=-1) / np.maximum(total, 1)


def random_split(x: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> tuple[float, float]:
    """A threshold drawn evenly between the least and the largest ``x``, and the impurity it leaves."""
    threshold = x.min() + rng.random() * (x.max() - x.min())
    low = x <= threshold
    return threshold, float(_impurity(counts[low].sum(axis=0)) + _impurity(counts[~low].sum(axis=0)))


def best_split(x: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> tuple[float, float]:
    """The threshold that leaves the least impurity, the lowest among equals, and that impurity."""
    order = np.argsort(x, kind="stable")
    x, below = x[order], np.cumsum(counts[order], axis=0)
    edges = np.flatnonzero(x[1:] > x[:-1])
    left = _impurity(below[edges]) + _impurity(below[-1] - below[edges])
    k = int(np.argmin(left))
    return float(x[edges[k]]), float(left[k])


def grow(features: np.ndarray, counts: np.ndarray, rng: np.random.Generator, split=best_split) -> np.ndarray:
    """How much the splits on each feature lower the impurity of one tree, as shares of 1.

    ``counts`` has a row of class counts per row of ``features``. Each node looks at the square
    root of the features, drawn at random, and at more only while all of them are constant
    there. Nodes are split until they are pure or their feature rows are equal."""
    n_features = features.shape[1]
    tried, gains = max(1, int(n_features**0.5)), np.zeros(n_features)
    nodes = [np.flatnonzero(counts.sum(axis=1))]
    while nodes:
        rows = nodes.pop()
        own, x = counts[rows], features[rows]
        before, best = float(_impurity(own.sum(axis=0))), None
        if before < 1e-9:
            continue
        for seen, feature in enumerate(rng.permutation(n_features)):
            if seen >= tried and best:
                break
            if x[:, feature].min() < x[:, feature].max():
                threshold, left = split(x[:, feature], own, rng)
                if best is None or left < best[0]:
                    best = left, feature, threshold
        if best:
            left, feature, threshold = best
            gains[feature] += before - left
            low = x[:, feature] <= threshold
            nodes += [rows[low], rows[~low]]
    return gains / (gains.sum() or 1.0)


def forest_importance(
    train: DataFrame, cols: Sequence[str], label: str = "label", trees: int = 100, bootstrap: bool = True, randomised: bool = False, seed: int = 0
) -> DataFrame:
    """``rank``, ``measure`` and ``importance`` of the features ``cols``, one class per value of ``label``.

    The importance is the mean share of a feature in the drop of Gini impurity. With
    ``bootstrap`` each tree sees as many rows as there are, drawn with replacement.
    With ``randomised`` thresholds are random instead of the best ones. Nulls in the features
    must have been filled. Without rows, or with one class only, all importances are 0."""
    cols = list(cols)
    ship_code_with_tasks()
    cells = train.groupBy(*cols, label).agg(F.count(F.lit(1)).alias("_rows"))
    days = cells.groupBy(*cols).agg(F.sort_array(F.collect_list(F.struct(F.col(label).alias("label"), F.col("_rows").alias("n")))).alias("_classes"))
    every = days.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(cols)
        rng = np.random.default_rng([seed, int(rows["_tree"].iloc[0])])
        day = np.repeat(np.arange(len(rows)), rows["_classes"].map(len))
        pairs = [(c["label"], c["n"]) for own in rows["_classes"] for c in own]
        classes, which = np.unique([p[0] for p in pairs], return_inverse=True)
        n = np.array([p[1] for p in pairs], np.int64)
        if bootstrap:
            n = rng.multinomial(n.sum(), n / n.sum())
        counts = np.zeros((len(rows), len(classes)))
        counts[day, which] = n
        shares = grow(rows[cols].to_numpy(float), counts, rng, random_split if randomised else best_split)
        return pd.DataFrame({"measure": cols, "share": shares})

    shares = every.groupBy("_tree").applyInPandas(run, "measure string, share double")
    named = train.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    mean = shares.groupBy("measure").agg(F.sum("share").alias("share"))
    total = F.sum("share").over(Window.partitionBy())
    importance = F.coalesce(F.try_divide(F.col("share"), total), F.lit(0.0))
    found = named.join(mean, "measure", "left").select("measure", importance.alias("importance"))
    by_rank = Window.orderBy(F.desc("importance"), "measure")
    return found.select(F.row_number().over(by_rank).alias("rank"), "measure", "importance")
