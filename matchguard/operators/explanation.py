"""Why a forest gives a row its probability: each split's change is credited to its feature.

A node's value is the probability its tree would give if it ended there. On a row's way down
a tree every split moves that value, and these moves add up from the root's value to the
tree's answer. Averaged over the trees, baseline plus credits is the forest's probability.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The nodes of a saved pipeline's random forest: tree, node, feature, cut, left, right, value.

    Leaves have feature -1. ``value`` is the share of label 1 among the node's weighted rows.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/*_RandomForestClassifier_*/data").select("treeID", "nodeData.*")
    counts = F.col("impurityStats")
    return nodes.select(
        F.col("treeID").alias("tree"), F.col("id").alias("node"), F.col("split.featureIndex").alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("cut"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"), (counts[1] / (counts[0] + counts[1])).alias("value"))


def feature_credits(nodes: DataFrame, features: Sequence[str]) -> Column:
    """For a complete row: the baseline, then every feature's credit, as an array.

    ``nodes`` are a forest's, whose number its settings bound; they travel with the tasks.
    """
    table = nodes.orderBy("tree", "node").toPandas()
    trees = [tuple(part[c].to_numpy() for c in ("feature", "cut", "left", "right", "value")) for _, part in table.groupby("tree")]

    @F.pandas_udf("array<double>")
    def credit(rows: pd.DataFrame) -> pd.Series:
        values = rows.to_numpy(dtype=float)
        credits = np.zeros((len(rows), 1 + values.shape[1]))
        for feature, cut, left, right, value in trees:
            credits[:, 0] += value[0]
            going, at = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
            while len(going := going[(inner := feature[at] >= 0)]):
                at = at[inner]
                used = feature[at]
                after = np.where(values[going, used] <= cut[at], left[at], right[at])
                credits[going, 1 + used] += value[after] - value[at]
                at = after
        return pd.Series(list(credits / len(trees)))

    return credit(F.struct(*[F.col(f).cast("double").alias(f) for f in features]))


def explain_scores(rows: DataFrame, nodes: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row for each complete row and feature: the keys, feature, value, contribution, baseline, probability."""
    credits = rows.withColumn("credits", feature_credits(nodes, features))
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                              F.col("credits")[i + 1].alias("contribution")) for i, f in enumerate(features)])
    total = F.aggregate("credits", F.lit(0.0), lambda a, b: a + b)
    return credits.select(*keys, F.inline(each), F.col("credits")[0].alias("baseline"), total.alias("probability")).select(
        *keys, "feature", "value", "contribution", "baseline", "probability")
