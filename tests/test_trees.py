"""Trees and forests against a plain search, and on planted drivers."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.operators import trees


def plain_gini(labels: np.ndarray) -> float:
    _, n = np.unique(labels, return_counts=True)
    return len(labels) * (1 - ((n / max(len(labels), 1)) ** 2).sum())


def test_splits_match_a_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(60):
        x = rng.integers(0, 6, 12).astype(float)
        if x.min() == x.max():
            continue
        counts = rng.integers(0, 4, (12, 3)).astype(float)
        labels = [np.repeat([0, 1, 2], c.astype(int)) for c in counts]

        def left(threshold):
            sides = [[own for own, v in zip(labels, x) if (v <= threshold) == low] for low in (True, False)]
            return sum(plain_gini(np.concatenate(side)) for side in sides if side)

        threshold, impurity = trees.best_split(x, counts, rng)
        assert impurity == pytest.approx(min(left(t) for t in set(x) - {x.max()})) and impurity == pytest.approx(left(threshold))
        threshold, impurity = trees.random_split(x, counts, rng)
        assert x.min() <= threshold < x.max() and impurity == pytest.approx(left(threshold))


def test_trees_grow_until_nodes_are_pure():
    """A staircase needs as many levels as it has steps."""
    x = np.arange(200.0)[:, None]
    assert trees.grow(x, np.eye(200), np.random.default_rng(0)).tolist() == [1.0]
    chess = np.array([[a, b] for a in (0, 1) for b in (0, 1)], float)
    gains = trees.grow(chess, np.array([[1, 0], [0, 1], [0, 1], [1, 0]], float), np.random.default_rng(0))
    assert gains.sum() == pytest.approx(1)


@pytest.mark.parametrize("options", [{}, {"bootstrap": False, "randomised": True}])
def test_the_planted_driver_ranks_first(spark, options):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), 1.0, int(a // 3) if rng.random() < 0.9 else 9) for a, b in rng.integers(0, 12, (600, 2))]
    table = spark.createDataFrame(rows, "x double, y double, constant double, label long")
    found = trees.forest_importance(table, ["x", "y", "constant"], trees=20, **options).orderBy("rank").collect()
    assert [r.measure for r in found] == ["x", "y", "constant"] and found[2].importance == 0
    assert sum(r.importance for r in found) == pytest.approx(1)
    again = trees.forest_importance(table.repartition(7), ["x", "y", "constant"], trees=20, **options).orderBy("rank").collect()
    assert [(r.measure, pytest.approx(r.importance)) for r in found] == [(r.measure, r.importance) for r in again]
    nothing = trees.forest_importance(table.where("false"), ["x", "y"], trees=3, **options).collect()
    assert [(r["rank"], r.measure, r.importance) for r in nothing] == [(1, "x", 0.0), (2, "y", 0.0)]
