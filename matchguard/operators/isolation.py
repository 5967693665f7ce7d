"""Isolation forest over match rows: how unusual a row is, learnt without ban labels.

Every tree splits a small sample at random values until its rows stand alone; the sooner a
row does, the more unusual it is. A fitted forest is a small table of splits, which can be
saved and loaded to score players' matches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_SEED

TREES, SAMPLE, DEEPEST = 100, 256, 8
#: Rows that the trees draw their samples from at most.
POOL = 50_000
SPLITS = "tree int, node int, feature int, cut double, left int, path double, sample int"


def average_path(rows: int) -> float:
    """Mean depth at which random splits isolate one of so many rows."""
    return 2 * sum(1 / i for i in range(1, rows)) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Nodes (feature, cut, left, path): a split sends values below the cut to ``left`` and
    others to the node after it; a leaf has feature -1 and the length of its path."""
    nodes, waiting = [None], [(0, rows, 0)]
    while waiting:
        at, own, depth = waiting.pop()
        varied = np.flatnonzero(np.ptp(own, axis=0))
        if depth == DEEPEST or not len(varied):
            nodes[at] = (-1, 0.0, 0, depth + average_path(len(own)))
            continue
        feature = int(rng.choice(varied))
        low, high = own[:, feature].min(), own[:, feature].max()
        cut = max(rng.uniform(low, high), np.nextafter(low, high))  # so that both sides have rows
        below = own[:, feature] < cut
        nodes[at] = (feature, float(cut), len(nodes), 0.0)
        waiting += [(len(nodes), own[below], depth + 1), (len(nodes) + 1, own[~below], depth + 1)]
        nodes += [None, None]
    return nodes


def fit_isolation_forest(rows: DataFrame, features: Sequence[str], key: str, trees: int = TREES,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """The forest's splits, from complete rows; none for an empty table.

    Each tree draws up to ``SAMPLE`` rows without repeats from a pool of at most ``POOL``,
    picked by a hash of ``key``, so the same rows give the same forest for any partitioning.
    """
    order = F.xxhash64(F.lit(int(seed)), F.lit("isolation"), key)
    pool = rows.orderBy(order, key).limit(POOL).select([F.col(f).cast("double") for f in features]).toPandas().to_numpy()
    rng, size = np.random.default_rng(seed), min(SAMPLE, len(pool))
    splits = [(t, i, *node, size) for t in range(trees if size else 0)
              for i, node in enumerate(grow_tree(pool[rng.choice(len(pool), size, replace=False)], rng))]
    return rows.sparkSession.createDataFrame(splits, SPLITS)


def save_forest(forest: DataFrame, path: str) -> str:
    forest.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_forest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPLITS).parquet(path)


def isolation_score(forest: DataFrame, features: Sequence[str]) -> Column:
    """How unusual a complete row is, from 0 to 1: 2 to the power of minus its mean path over
    that of the sample. Equal features give equal scores."""
    nodes = forest.orderBy("tree", "node").toPandas()  # at most 2 ** (DEEPEST + 1) for each tree
    grown = [tuple(part[c].to_numpy() for c in ("feature", "cut", "left", "path")) for _, part in nodes.groupby("tree")]
    usual = average_path(int(nodes["sample"].max())) if len(nodes) else 0.0

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        values, every = rows.to_numpy(dtype=float), np.arange(len(rows))
        total = np.zeros(len(rows))
        for feature, cut, left, path in grown:
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEEPEST):
                inner = feature[at] >= 0
                at = np.where(inner, left[at] + (values[every, feature[at]] >= cut[at]), at)
            total += path[at]
        return pd.Series(2.0 ** -(total / max(len(grown), 1) / (usual or 1.0)))

    return score(F.struct(*[F.col(f).cast("double").alias(f) for f in features]))
