"""The isolation forest on made-up rows and on the population."""

import numpy as np
import pytest

from matchguard.operators import isolation


def test_average_path():
    assert [isolation.average_path(n) for n in (0, 1, 2, 3)] == pytest.approx([0, 0, 1, 5 / 3])


def test_odd_rows_stand_out_for_any_partitioning(spark, tmp_path):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(900, 2)).round(1), [[9.0, -9.0]], [[0.0, 0.0]] * 2])
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id int, a double, b double")
    forest = isolation.fit_isolation_forest(rows, ["a", "b"], "id")
    assert forest.collect() == isolation.fit_isolation_forest(rows.repartition(9), ["a", "b"], "id").collect()
    loaded = isolation.load_forest(spark, isolation.save_forest(forest, f"{tmp_path}/f"))
    scores = [r[0] for r in rows.orderBy("id").select(isolation.isolation_score(loaded, ["a", "b"])).collect()]
    assert scores[900] == max(scores) > 0.65 and scores[901] == scores[902] < 0.5
    none = isolation.fit_isolation_forest(rows.limit(0), ["a", "b"], "id")
    assert none.count() == 0 and rows.limit(0).select(isolation.isolation_score(none, ["a", "b"])).count() == 0
