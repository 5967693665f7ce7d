"""Per-match and per-player risk from model probabilities.

Every operator takes a frame of scored history rows and the names of its score columns,
so the same code serves fitted models and any other scorer. Per-player windows here run
over a player's recent history, which the history step caps (50 rows by default), so a
window partition never grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import (
    ANOMALY_FEATURES, ANOMALY_PERCENTILE, CERTAIN_FROM, PREDICTION_THRESHOLD, SUSPECT_FROM,
)
from matchguard.functions.columns import exact_mean, round_half_even

DEFAULT_SCORES = {"a": "score_a", "b": "score_b"}


def risk_tier(score: str | Column, suspect_from: float = SUSPECT_FROM,
              certain_from: float = CERTAIN_FROM) -> Column:
    """'normal' below ``suspect_from``, 'suspect' below ``certain_from``, else 'certain'."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < F.lit(suspect_from), F.lit("normal"))
        .when(s < F.lit(certain_from), F.lit("suspect"))
        .otherwise(F.lit("certain"))
    )


def with_risk_tiers(df: DataFrame, scores: Mapping[str, str] = DEFAULT_SCORES) -> DataFrame:
    return df.withColumns({f"tier_{m}": risk_tier(c) for m, c in scores.items()})


def threshold_prediction(score: str | Column, threshold: float = PREDICTION_THRESHOLD) -> Column:
    """Boolean prediction ``score >= threshold``; null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    return s >= F.lit(threshold)


def summarize_risk(
    df: DataFrame,
    scores: Mapping[str, str] = DEFAULT_SCORES,
    key: str | Sequence[str] = "playerId",
    threshold: float = PREDICTION_THRESHOLD,
) -> DataFrame:
    """Per key: match_count, and per model the mean score and the share strictly above
    ``threshold``, both rounded to 2 places with ties to even.

    ``match_count`` counts rows with a null score too; the mean skips them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.count("*").alias("match_count")]
    for m, c in scores.items():
        aggs.append(round_half_even(exact_mean(c)).alias(f"avg_prediction_{m}"))
        aggs.append(
            round_half_even(F.count_if(F.col(c) > F.lit(threshold)) / F.count("*")).alias(f"positive_ratio_{m}")
        )
    return df.groupBy(*keys).agg(*aggs)


def summary_json(summary: DataFrame, key: str = "playerId") -> DataFrame:
    """The analyzer's nested JSON record of each summary row; a null mean is JSON null."""
    def model(m: str) -> Column:
        return F.struct(
            F.col(f"avg_prediction_{m}").alias("avg_prediction"),
            F.col(f"positive_ratio_{m}").alias("positive_ratio"),
        )
    body = F.struct(F.struct(model("a").alias("model1"), model("b").alias("model2"),
                             F.col("match_count")).alias("summary"))
    return summary.select(key, F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def risk_tier_counts(df: DataFrame, scores: Mapping[str, str] = DEFAULT_SCORES,
                     key: str = "playerId") -> DataFrame:
    """Matches per risk tier, per key and model; empty tiers are 0, null scores in none."""
    long = df.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("score"))
                            for m, c in scores.items()])).alias("s"),
    ).select(key, "s.model", "s.score")
    tier = risk_tier("score")
    return long.groupBy(key, "model").agg(
        F.count_if(tier == "normal").cast("bigint").alias("normal_count"),
        F.count_if(tier == "suspect").cast("bigint").alias("suspect_count"),
        F.count_if(tier == "certain").cast("bigint").alias("certain_count"),
    )


def probability_trend(df: DataFrame, scores: Sequence[str] = ("score_a", "score_b"),
                      key: str = "playerId") -> DataFrame:
    """Each key's rows numbered by survival time ascending (ties by match id)."""
    w = Window.partitionBy(key).orderBy(F.col("timeSurvived").asc(), F.col("match_id").asc())
    return df.select(
        key, F.row_number().over(w).alias("step"), "match_id", "timeSurvived", *scores
    )


def anomaly_flags(
    df: DataFrame,
    features: Sequence[str] = ANOMALY_FEATURES,
    key: str | Sequence[str] = "playerId",
    percentile: float = ANOMALY_PERCENTILE,
) -> DataFrame:
    """Adds ``<f>_anomaly``: the value is at or above the group's linearly interpolated
    ``percentile`` of its non-null values; false for a null value.

    With the default grouping (the player's own rows) the group is the capped history.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys)
    return df.withColumns({
        f"{f}_anomaly": F.coalesce(
            F.col(f) >= F.percentile(F.col(f), F.lit(percentile)).over(w), F.lit(False)
        )
        for f in features
    })


def player_feature_means(df: DataFrame, features: Sequence[str], key: str = "playerId") -> DataFrame:
    """Long table (key, feature, mean) of each feature's mean over the key's rows.

    Aggregates first (one row per key), then unpivots, so the shuffle carries one
    partial row per key and task rather than one row per feature value. The sums are
    exact, so a mean is the same double however the rows were partitioned, and it can
    serve as a join key.
    """
    wide = df.groupBy(key).agg(*[exact_mean(F.col(f)).alias(f) for f in features])
    return wide.unpivot(key, list(features), "feature", "mean")
