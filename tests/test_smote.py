import math
import random

from pyspark.sql import functions as F

from matchguard.operators.smote import smote


def _frame(spark, rows):
    return spark.createDataFrame(rows, "record_id long, banned int, a double, b double").withColumn("pos", F.lit(0))


def test_smote_count_and_interpolation(spark):
    rnd = random.Random(3)
    rows = [(i, 0, rnd.random() * 10, rnd.random() * 100) for i in range(10)]
    rows += [(100 + i, 1, rnd.random() * 10, rnd.random() * 100) for i in range(6)]
    out = smote(_frame(spark, rows), ["a", "b"], ["record_id", "pos"]).collect()
    assert len(out) == 4
    banned = {r[0]: (r[2], r[3]) for r in rows if r[1] == 1}
    for r in out:
        x, y = banned[r.parent_record_id], banned[r.neighbor_record_id]
        assert r.parent_record_id != r.neighbor_record_id
        for i, f in enumerate(("a", "b")):
            assert min(x[i], y[i]) - 1e-9 <= r[f] <= max(x[i], y[i]) + 1e-9


def test_smote_neighbours_are_among_the_k_nearest_with_copies(spark):
    rnd = random.Random(11)
    banned = [(1000 + i, 1, rnd.gauss(0, 1) * 50, rnd.gauss(0, 1) * 3) for i in range(300)]
    # A large group of identical rows, plus small groups of copies.
    banned += [(5000 + i, 1, 1.0, 2.0) for i in range(150)]
    banned += [(8000 + i, 1, banned[i][2], banned[i][3]) for i in range(40)]
    normal = [(i, 0, 0.0, 0.0) for i in range(2000)]
    out = smote(_frame(spark, banned + normal), ["a", "b"], ["record_id", "pos"]).collect()
    assert len(out) == 2000 - len(banned)
    where = {r[0]: (r[2], r[3]) for r in banned}
    for r in out:
        x = where[r.parent_record_id]
        dists = sorted(math.dist(x, where[j]) for j in where if j != r.parent_record_id)
        assert r.parent_record_id != r.neighbor_record_id
        assert math.dist(x, where[r.neighbor_record_id]) <= dists[4] + 1e-9
