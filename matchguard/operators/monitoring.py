"""Watching players and models over time: sudden changes of play, drift of what is scored,
and whether risk scores single out the players who are banned later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import PREDICTION_THRESHOLD, SERVING_FEATURES
from matchguard.functions.columns import exact_mean, nan_to_null
from matchguard.operators.evaluation import roc_auc
from matchguard.operators.profiles import is_banned, profile_items
from matchguard.operators.ranking import running_totals, sums_before
from matchguard.session import work_root

#: Matches that a split must leave on either side.
LEAST_SIDE = 3


def performance_breaks(rows: DataFrame, value: str = "damageDealt", at: str = "createdAt", side: int = LEAST_SIDE) -> DataFrame:
    """For each player the match from which ``value`` changed most.

    ``rows`` has playerId, match_id, ``at`` and ``value``, none null. In order of time, then
    match, a player's matches are split where the two sides have the least squared deviation
    from their own means, which is where running sums lie furthest from an even course. Splits
    whose worth agrees to 12 places are equal, and the earliest counts. Players with fewer
    than two sides of matches or with one value throughout have no row.

    Columns: playerId, matches, break_match_id, break_at, mean_before, mean_after.
    """
    x = F.col(value)
    summed = sums_before(rows.select("playerId", "match_id", at, value), "playerId", [at, "match_id"],
                         {"n": F.lit(1), "x": x.cast("decimal(30,12)"), "xx": x * x}, {"low": x, "high": -x})
    n, before = F.col("all_n"), F.col("before_n")
    total, early = F.col("all_x").cast("double"), F.col("before_x").cast("double")
    course = early - before * total / n
    explained = course * course * n / (before * (n - before)) / (F.col("all_xx") - total * total / n)
    best = F.max(F.struct(
        F.round(explained, 12).alias("worth"), (-before).alias("earliest"), n.alias("matches"), F.col("match_id").alias("break_match_id"),
        F.col(at).alias("break_at"), (early / before).alias("mean_before"), ((total - early) / (n - before)).alias("mean_after")))
    splits = summed.where((before >= side) & (n - before >= side) & (F.col("low") < -F.col("high")))
    return splits.groupBy("playerId").agg(best.alias("b")).select(
        "playerId", *[f"b.{c}" for c in ("matches", "break_match_id", "break_at", "mean_before", "mean_after")])


def serving_drift(served: DataFrame, reference: DataFrame, features: Sequence[str] = SERVING_FEATURES,
                  month: str = "month") -> DataFrame:
    """How far each month's served rows lie from the reference rows, for every feature.

    Columns: month, feature, n and mean of the served values, reference_mean, and distance:
    the largest difference between the shares of values at or below any x (the two-sample
    Kolmogorov-Smirnov statistic). Null and NaN values are left out; the distance is null if
    either side has none. The reference is counted once, not once a month: differences are
    largest at or just below a served value.
    """
    work_root(served.sparkSession)
    features = list(features)
    long = lambda df, keys: df.select(*keys, *[nan_to_null(F.col(f).cast("double")).alias(f) for f in features]).unpivot(
        keys, features, "feature", "value")
    ours, theirs = long(served, [month]).checkpoint(), long(reference, [])
    means = ours.groupBy(month, "feature").agg(F.count("value").alias("n"), exact_mean("value").alias("mean"))
    sizes = theirs.groupBy("feature").agg(F.count("value").alias("all_reference"), exact_mean("value").alias("reference_mean"))

    counted = ours.where("value is not null").groupBy(month, "feature", "value").agg(
        F.count("*").alias("served"), F.lit(0).cast("bigint").alias("reference"))
    merged = counted.unionByName(
        theirs.where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("reference")), allowMissingColumns=True)
    against = running_totals(merged, ["feature"], "value", ["reference"]).where(F.col(month).isNotNull())
    both = running_totals(against.drop("reference"), [month, "feature"], "value", ["served"])
    both = both.join(F.broadcast(means.select(month, "feature", "n")), [month, "feature"]).join(F.broadcast(sizes), "feature")
    share = lambda side, n, ties: (F.col(f"cum_{side}") - ties) / F.col(n)
    apart = F.greatest(F.abs(share("served", "n", 0) - share("reference", "all_reference", 0)),
                       F.abs(share("served", "n", F.col("tie_served")) - share("reference", "all_reference", F.col("tie_reference"))))
    distances = both.where("all_reference > 0").groupBy(month, "feature").agg(F.max(apart).alias("distance"))
    return (means.join(distances, [month, "feature"], "left").join(F.broadcast(sizes), "feature", "left")
            .select(month, "feature", "n", "mean", "reference_mean", "distance"))


def month_starts(lookups: DataFrame) -> list:
    """Starts of the calendar months after the earliest successful lookup, up to the latest one."""
    ends = lookups.where("status = 200").agg(F.min("requested_at").alias("a"), F.max("requested_at").alias("b"))
    months = F.sequence(F.add_months(F.trunc("a", "month"), 1).cast("timestamp"), F.date_trunc("month", "b"), F.expr("interval 1 month"))
    after = F.add_months(F.trunc("a", "month"), 1).cast("timestamp") <= F.date_trunc("month", "b")
    return [r.c for r in ends.where(after).select(F.explode(months).alias("c")).collect()]


def ban_backtest(lookups: DataFrame, scored: DataFrame, scores: Mapping[str, str],
                 threshold: float = PREDICTION_THRESHOLD) -> DataFrame:
    """Whether risk scores single out, at each month's start, the players banned afterwards.

    ``scored`` has playerId, landed_at and the score columns that ``scores`` names for each
    model; null scores are left out. At a cutoff count players whose latest lookup before it
    shows no ban, who are looked up again later and have a scored match that had landed; their
    risk is the mean score of those matches. Nothing that happens later changes it.

    History is read once: each row goes to the first cutoff that sees it, a player keeps one
    entry for each of these, and the state at every cutoff follows from running over them.

    Columns: cutoff, model, players, banned_later, flagged (risk of at least ``threshold``),
    hits (flagged and banned later), auc of risk against later bans (null without both kinds).
    """
    spark = lookups.sparkSession
    work_root(spark)
    starts = month_starts(lookups)
    cutoffs = spark.createDataFrame([(i, c, m) for i, c in enumerate(starts) for m in scores], "seen int, cutoff timestamp, model string")
    # Places are those of the first cutoff after a time; len(starts) is after them all.
    first_seen = lambda time: sum((F.when(F.col(time) >= F.lit(c), 1).otherwise(0) for c in starts), F.lit(0))
    order = F.struct("requested_at", "request_id", (-F.col("pos")).alias("pos"), is_banned().alias("banned"))
    items = (profile_items(lookups).where("playerId is not null").groupBy("playerId", first_seen("requested_at").alias("seen"))
             .agg(F.max(order).alias("latest"), F.max(is_banned()).alias("any_ban")))
    sums = [f(c).alias(f"{n}_{m}") for m, s in scores.items()
            for n, f, c in (("sum", F.sum, F.col(s).cast("decimal(28,9)")), ("count", F.count, F.col(s)))]
    risks = scored.groupBy("playerId", first_seen("landed_at").alias("seen")).agg(*sums)
    every = items.select("playerId").distinct().select("playerId", F.explode(F.sequence(F.lit(0), F.lit(len(starts)))).alias("seen"))
    state = every.join(items, ["playerId", "seen"], "left").join(risks, ["playerId", "seen"], "left")
    past = Window.partitionBy("playerId").orderBy("seen")
    later = past.rowsBetween(1, Window.unboundedFollowing)
    now = state.select(
        "playerId", "seen", F.last("latest.banned", ignorenulls=True).over(past).alias("banned"),
        F.max("any_ban").over(later).alias("banned_later"),
        *[F.sum(f"{n}_{m}").over(past).alias(f"{n}_{m}") for m in scores for n in ("sum", "count")])
    judged = now.where(~F.col("banned") & F.col("banned_later").isNotNull()).select(
        "seen", F.col("banned_later").cast("int").alias("later"), F.inline(F.array(*[F.struct(
            F.lit(m).alias("model"), F.try_divide(F.col(f"sum_{m}").cast("decimal(28,9)"), F.col(f"count_{m}")).cast("double").alias("risk"))
            for m in scores]))).where("risk is not null").checkpoint()
    high = F.col("risk") >= threshold
    counts = judged.groupBy("seen", "model").agg(
        F.count("*").alias("players"), F.sum("later").alias("banned_later"), F.count_if(high).alias("flagged"),
        F.count_if(high & (F.col("later") == 1)).alias("hits"))
    aucs = roc_auc(judged, "later", "risk", ["seen", "model"])
    return (cutoffs.join(counts, ["seen", "model"], "left").join(aucs, ["seen", "model"], "left")
            .na.fill(0, ["players", "banned_later", "flagged", "hits"])
            .select("cutoff", "model", "players", "banned_later", "flagged", "hits", "auc"))
