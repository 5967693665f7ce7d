"""Exact nearest neighbours against comparing all pairs."""

import numpy as np
import pytest

from matchguard.operators.neighbours import Nearest, nearest_neighbours

NAMES = ["a", "b", "c"]


def all_pairs(points, k):
    away = np.zeros((len(points), len(points)))
    for x in points.T:
        away += (x[:, None] - x) ** 2
    np.fill_diagonal(away, np.inf)
    order = np.lexsort((np.broadcast_to(np.arange(len(points)), away.shape), away), axis=1)[:, :k]
    return {(i, int(j), float(np.sqrt(away[i, j]))) for i, row in enumerate(order) for j in row if i != j}


@pytest.mark.parametrize("cell_rows", [10_000, 60])
@pytest.mark.parametrize("places", [0, 6])
def test_neighbours_equal_all_pairs(spark, cell_rows, places):
    """In one cell and in many; rounded to whole numbers, points repeat and distances tie."""
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(0, 4, (500, 3)), rng.normal(30, 1, (200, 3)), [[900, 0, 0]]]).round(places)
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id bigint, a double, b double, c double")
    found = nearest_neighbours(frame.repartition(5), "id", NAMES, 5, cell_rows).collect()
    assert {tuple(r) for r in found} == all_pairs(points, 5) and len(found) == 5 * len(points)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(i, float(i), 0.0, 0.0) for i in range(3)], "id bigint, a double, b double, c double")
    assert sorted((r.x, r.y) for r in nearest_neighbours(frame, "id", NAMES, 5).collect()) == [
        (i, j) for i in range(3) for j in range(3) if i != j]
    assert nearest_neighbours(frame.limit(0), "id", NAMES, 5).count() == 0
    assert nearest_neighbours(frame.limit(1), "id", NAMES, 5).count() == 0


def test_compared_pairs_grow_about_as_the_rows_do():
    rng, often = np.random.default_rng(6), []
    for n in (2_000, 16_000):
        points = rng.normal(size=(n, 3)) * [100, 30, 10]
        nearest = Nearest(points, np.arange(n), 5)
        nearest.search(np.arange(n), points, np.arange(n))
        often.append(nearest.compared / n)
    assert often[1] < 1.5 * often[0] < 600
