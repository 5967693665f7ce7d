"""Splits, folds and rebalancing that do not depend on partitioning.

Every random choice is a hash of (seed, purpose, key), so results are the same for any
partitioning, order or rerun, and the split, the folds and the oversampling are
independent of each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import CV_FOLDS, DEFAULT_SEED, TEST_SHARE
from matchguard.functions.columns import uniform


#: Buckets that rows are ranked in. The ranks depend on it, so it is no cluster setting.
RANK_BUCKETS = 512


def train_test_split(df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``part``: 'test' with probability ``test_share``, else 'train' (unstratified)."""
    u = uniform(seed, "split", *keys)
    return df.withColumn("part", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def hash_rank(df: DataFrame, keys: Sequence[str], seed: int, purpose: str,
              groups: Sequence[str] = (), buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``_rank``: 0, 1, 2, ... within each group, in a fixed pseudo-random order.

    The order is a hash of (seed, purpose, key). The rank is computed without a global
    sort: rows are hashed into buckets, ranked within each (group, bucket), and shifted
    by the sizes of the group's earlier buckets, a table of at most groups x buckets
    rows that is broadcast.
    """
    keys, groups = list(keys), list(groups)
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) for c in keys])
    hashed = df.withColumns({"_h": h, "_b": F.pmod(h, F.lit(buckets))})
    sizes = hashed.groupBy(*groups, "_b").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_b").orderBy("_h", *keys)
    ranked = hashed.join(F.broadcast(offsets), [*groups, "_b"]).withColumn(
        "_rank", F.row_number().over(within) - 1 + F.col("_off"))
    return ranked.drop("_h", "_b", "_off")


def stratified_folds(df: DataFrame, keys: Sequence[str], label: str = "banned", k: int = CV_FOLDS,
                     seed: int = DEFAULT_SEED, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``fold`` in 0..k-1 so that each class is spread over the folds as evenly as
    possible (fold sizes within a class differ by at most one row): the fold is the
    row's rank within its class, in a fixed pseudo-random order, modulo k."""
    ranked = hash_rank(df, keys, seed, "fold", [label], buckets)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def class_counts(df: DataFrame, label: str = "banned") -> tuple[int, int]:
    """(normal rows, banned rows), from one aggregate."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    return int(row["n0"] or 0), int(row["n1"] or 0)


def oversample_minority(df: DataFrame, keys: Sequence[str], label: str = "banned",
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``copies``: 1 for normal rows; for banned rows a whole number with mean
    ``f = normal / banned`` (``floor(f)``, plus one with probability ``frac(f)``), a fixed
    function of seed and key. Rows with 0 copies stay in the output.
    """
    n0, n1 = class_counts(df, label)
    if n1 == 0:
        raise ValueError("cannot oversample: there are no banned rows (label 1) to sample from")
    f = n0 / n1
    base, frac = math.floor(f), f - math.floor(f)
    extra = (uniform(seed, "oversample", *keys) < F.lit(frac)).cast("bigint")
    copies = F.when(F.col(label) == 1, F.lit(base).cast("bigint") + extra).otherwise(F.lit(1).cast("bigint"))
    return df.withColumn("copies", copies)


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat every row ``copies`` times (for consumers that cannot take row weights)."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))
                         ).drop("_copy")


def rebalanced_training_split(df: DataFrame, keys: Sequence[str], label: str = "banned",
                              seed: int = DEFAULT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Split first, then oversample only the training part: no copy of a test row can
    reach training. Returns the train rows with ``copies``."""
    train = train_test_split(df, keys, seed, test_share).where(F.col("part") == "train").drop("part")
    return oversample_minority(train, keys, label, seed)
