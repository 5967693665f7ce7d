"""Honest ban probabilities from model scores, by isotonic regression.

Models learn from balanced classes, so their scores overstate the risk. The calibrated
rate is the function of the score that never falls and comes closest to the labels: each
score's share of banned rows, with neighbours pooled wherever the share would fall. Pooling
runs first inside ranges of scores, one in a task, then across the pools that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.session import work_root


def pooled(counts: Iterable[tuple]) -> list[tuple]:
    """(key, rows, ones) in order, with neighbours pooled under the first one's key until shares rise."""
    pools = []
    for key, rows, ones in counts:
        while pools and pools[-1][2] * rows >= ones * pools[-1][1]:
            key, more, others = pools.pop()
            rows, ones = rows + more, ones + others
        pools.append((key, rows, ones))
    return pools


def pool_keys(scores: pd.Series, rows: pd.Series, ones: pd.Series) -> list[float]:
    """The first score of each sorted score's pool."""
    pools = pooled(zip(scores.tolist(), map(int, rows), map(int, ones)))
    firsts = pd.Series([key for key, _, _ in pools])
    return firsts[firsts.searchsorted(scores, side="right") - 1].tolist()


def calibrated_rates(df: DataFrame, scores: Mapping[str, str], label: str = "banned") -> DataFrame:
    """The calibrated rate of every distinct score of every model.

    ``scores`` names each model's score column; null and NaN scores are left out. Columns:
    model, score, rows, banned_rows, ban_rate. Rows are counted by score first, and what one
    task pools last are the pools of all ranges, far fewer than the scores.
    """
    spark = df.sparkSession
    work_root(spark)
    long = df.select(label, F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("score")) for m, c in scores.items()])))
    counts = long.where(F.col("score").isNotNull() & ~F.isnan("score")).groupBy("model", "score").agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("banned_rows"))
    ranges = counts.repartitionByRange("model", "score").sortWithinPartitions("model", "score")

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := list(batches):
            for _, part in pd.concat(found).groupby("model"):
                yield part.assign(pool=pool_keys(part["score"], part["rows"], part["banned_rows"]))

    def pool_all(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        pools["first"] = pool_keys(pools["pool"], pools["rows"], pools["ones"])
        sums = pools.groupby("first")[["rows", "ones"]].transform("sum")
        return pools.assign(ban_rate=sums["ones"] / sums["rows"])[["model", "pool", "ban_rate"]]

    local = ranges.mapInPandas(pool_range, "model string, score double, rows bigint, banned_rows bigint, pool double").checkpoint()
    rates = (local.groupBy("model", "pool").agg(F.sum("rows").alias("rows"), F.sum("banned_rows").alias("ones"))
             .groupBy("model").applyInPandas(pool_all, "model string, pool double, ban_rate double"))
    return local.join(rates, ["model", "pool"]).select("model", "score", "rows", "banned_rows", "ban_rate")
