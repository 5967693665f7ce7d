"""Normal-versus-banned cohort statistics over the labeled population.

Statistics are grouped aggregates with map-side partial aggregation. Python steps are
the Student's t tail, applied to one row per feature after aggregation, and the matrix
products behind the correlations.
NaN counts as null everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import STAT_FEATURES
from matchguard.functions.columns import nan_to_null
from matchguard.functions.stats import t_two_sided_udf
from matchguard.operators.ranking import exact_quantiles, quantiles_from_histogram
from matchguard.session import work_root

LABEL = "banned"


def _clean(pop: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return pop.select(*extra, *[nan_to_null(F.col(f).cast("double")).alias(f) for f in features])


def _long(pop: DataFrame, features: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """(extra..., feature, value) with one row per non-null feature value."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value"))
                        for f in features])
    return (pop.select(*extra, F.inline(entries))
            .where(F.col("value").isNotNull()))


def cohort_means(pop: DataFrame, features: Sequence[str] = STAT_FEATURES) -> DataFrame:
    """Per class and feature: mean of the non-null values and how many there were, plus
    the win rate (share of rows with a raw winPlace of 1)."""
    clean = _clean(pop, features, [LABEL])
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.count(f).alias(f"n_{f}")]
    aggs += [F.count_if(F.col("winPlace") == 1).alias("w_win"), F.count("winPlace").alias("n_win")]
    wide = clean.groupBy(LABEL).agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"n_{f}").alias("n"))
            for f in features]
    rows.append(F.struct(
        F.lit("win_rate").alias("feature"),
        F.try_divide(F.col("w_win").cast("double"), F.col("n_win").cast("double")).alias("mean"),
        F.col("n_win").alias("n"),
    ))
    return wide.select(F.col(LABEL).cast("int").alias(LABEL), F.inline(F.array(*rows)))


def cohort_ttest(pop: DataFrame, features: Sequence[str] = STAT_FEATURES, variant: str = "welch") -> DataFrame:
    """Two-sample t-test of banned against normal rows, per feature.

    ``variant`` is 'welch' (unequal variances, Welch-Satterthwaite degrees of freedom) or
    'pooled' (Student's test with a pooled variance and n_0 + n_1 - 2 degrees of freedom).
    One global aggregate computes count, mean and sample variance per class and feature;
    t, degrees of freedom and the two-sided p-value follow per feature row.
    """
    if variant not in ("welch", "pooled"):
        raise ValueError("variant must be 'welch' or 'pooled'")
    clean = _clean(pop, features, [LABEL])
    aggs = []
    for f in features:
        for k in (0, 1):
            v = F.when(F.col(LABEL) == k, F.col(f))
            aggs += [F.count(v).alias(f"n{k}_{f}"), F.avg(v).alias(f"m{k}_{f}"),
                     F.var_samp(v).alias(f"v{k}_{f}")]
    wide = clean.agg(*aggs)
    rows = [F.struct(
        F.lit(f).alias("feature"),
        *[F.col(f"{s}{k}_{f}").alias(f"{s}_{k}") for k in (0, 1) for s in ("n", "m", "v")],
    ) for f in features]
    long = wide.select(F.inline(F.array(*rows)))
    se0 = F.col("v_0") / F.col("n_0")
    se1 = F.col("v_1") / F.col("n_1")
    ok = (F.col("n_0") >= 2) & (F.col("n_1") >= 2) & ~((F.col("v_0") == 0) & (F.col("v_1") == 0))
    if variant == "welch":
        t = F.when(ok, (F.col("m_1") - F.col("m_0")) / F.sqrt(se0 + se1))
        dof = F.when(ok, (se0 + se1) * (se0 + se1)
                     / (se1 * se1 / (F.col("n_1") - 1) + se0 * se0 / (F.col("n_0") - 1)))
    else:
        dof_p = F.col("n_0") + F.col("n_1") - 2
        pooled = ((F.col("n_0") - 1) * F.col("v_0") + (F.col("n_1") - 1) * F.col("v_1")) / dof_p
        t = F.when(ok, (F.col("m_1") - F.col("m_0"))
                   / F.sqrt(pooled * (1.0 / F.col("n_0") + 1.0 / F.col("n_1"))))
        dof = F.when(ok, dof_p.cast("double"))
    tested = long.select(
        "feature", F.col("n_0").cast("bigint").alias("n_0"), F.col("n_1").cast("bigint").alias("n_1"),
        F.col("m_0").alias("mean_0"), F.col("m_1").alias("mean_1"), t.alias("t"), dof.alias("df"),
    )
    return tested.withColumn("p_value", t_two_sided_udf(F.abs(F.col("t")), F.col("df")))


def banned_player_zscores(pop: DataFrame, features: Sequence[str] = STAT_FEATURES,
                          limit: float = 3.0) -> DataFrame:
    """Each banned player's feature means as z-scores against the normal rows.

    A player counts as banned when any of its rows is labeled banned; its mean uses all
    its rows. The normal-row statistics are one row per feature and are broadcast.
    """
    clean = _clean(pop, features, ["playerId", LABEL])
    normal = _long(clean.where(F.col(LABEL) == 0), features, []).groupBy("feature").agg(
        F.avg("value").alias("ref_mean"), F.stddev_samp("value").alias("ref_sd"))
    players = (
        clean.groupBy("playerId")
        .agg(F.max(LABEL).alias("_any_banned"), *[F.avg(f).alias(f) for f in features])
        .where(F.col("_any_banned") == 1)
        .unpivot("playerId", list(features), "feature", "player_mean")
    )
    z = F.when((F.col("ref_sd") != 0) & F.col("player_mean").isNotNull(),
               (F.col("player_mean") - F.col("ref_mean")) / F.col("ref_sd"))
    return (
        players.join(F.broadcast(normal), "feature", "left")
        .select("playerId", "feature", "player_mean", z.alias("z"))
        .withColumn("flagged", F.coalesce(F.abs("z") >= F.lit(limit), F.lit(False)))
    )


def survival_kills_density(pop: DataFrame) -> DataFrame:
    """Rows per (class, survival minute, kills): the survival-versus-kills scatter."""
    return (
        pop.where(F.col("timeSurvived").isNotNull() & F.col("kills").isNotNull())
        .groupBy(F.col(LABEL).cast("int").alias(LABEL),
                 F.floor(F.col("timeSurvived") / 60).cast("bigint").alias("minute"), "kills")
        .agg(F.count("*").alias("rows"))
    )


def pair_moments(clean: DataFrame) -> DataFrame:
    """For each task and pair of columns, what the rows that have both come to.

    Columns: a and b (column numbers), n, means, centred sums of squares and products,
    and ranges. A task adds up one matrix product per Arrow batch, around the first
    batch's means so that the sums stay well conditioned.
    """
    k = len(clean.columns)
    schema = ("a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double, "
              "lo_a double, hi_a double, lo_b double, hi_b double")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, n, s, ss, p = None, *np.zeros((4, k, k))
        lo, hi = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            has = ~np.isnan(x)
            for b in range(k):  # the range of every column over the rows that have column b
                both = has & has[:, b:b + 1]
                lo[:, b] = np.minimum(lo[:, b], np.where(both, x, np.inf).min(axis=0))
                hi[:, b] = np.maximum(hi[:, b], np.where(both, x, -np.inf).max(axis=0))
            if shift is None:
                shift = np.where(has, x, 0).sum(axis=0) / np.maximum(has.sum(axis=0), 1)
            x, has = np.where(has, x - shift, 0), has.astype(float)
            n, s, ss, p = n + has.T @ has, s + x.T @ has, ss + (x * x).T @ has, p + x.T @ x
        if shift is None:
            return
        a, b = np.nonzero(np.triu(n, 1))
        count, sum_a, sum_b = n[a, b], s[a, b], s[b, a]
        yield pa.RecordBatch.from_arrays([
            pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(count.astype("int64")),
            *map(pa.array, (shift[a] + sum_a / count, shift[b] + sum_b / count, ss[a, b] - sum_a**2 / count,
                            ss[b, a] - sum_b**2 / count, p[a, b] - sum_a * sum_b / count,
                            lo[a, b], hi[a, b], lo[b, a], hi[b, a]))],
            names=[c.split()[0] for c in schema.split(", ")])

    return clean.mapInArrow(add_up, schema)


def feature_correlations(pop: DataFrame, features: Sequence[str] = STAT_FEATURES) -> DataFrame:
    """Pearson correlation of every pair of features and the label, over the rows where
    both are present.

    The rows are read once. Each task returns one row per pair, and these are combined
    around the pair's overall means. A column constant on the pair's rows gives null.
    """
    cols = list(features) + [LABEL]
    pair = Window.partitionBy("a", "b")
    mean = lambda c: F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair)
    off = pair_moments(_clean(pop, cols)).withColumns(
        {"off_a": F.col("mean_a") - mean("mean_a"), "off_b": F.col("mean_b") - mean("mean_b")})
    total = lambda c, x, y: F.sum(F.col(c) + F.col("n") * F.col(x) * F.col(y)).alias(c)
    combined = off.groupBy("a", "b").agg(
        F.sum("n").alias("n"), total("aa", "off_a", "off_a"), total("bb", "off_b", "off_b"),
        total("ab", "off_a", "off_b"),
        ((F.min("lo_a") < F.max("hi_a")) & (F.min("lo_b") < F.max("hi_b"))).alias("varied"))
    names = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.lit(cols[i]).alias("feature_a"),
                               F.lit(cols[j]).alias("feature_b"))
                      for i in range(len(cols)) for j in range(i + 1, len(cols))])
    pairs = pop.sparkSession.range(1).select(F.inline(names)).join(combined, ["a", "b"], "left")
    r = F.when(F.col("varied"), F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0), F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb")))))
    return pairs.select("feature_a", "feature_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), r.alias("r"))


QUARTILES = (0.25, 0.5, 0.75)


def feature_distributions(pop: DataFrame, features: Sequence[str] = STAT_FEATURES,
                          bins: int = 10) -> DataFrame:
    """Per class and feature: n, mean, sd, min, quartiles, max and an equal-width
    histogram of ``bins`` counts (left-closed bins, the last also right-closed).

    The population is scanned once, into a (class, feature, value, count) histogram
    written as a checkpoint; every statistic is then derived from that histogram, whose
    size is the number of distinct values rather than the number of rows. Quartiles are
    exact and located with distributed running counts.
    """
    work_root(pop.sparkSession)
    keys = [LABEL, "feature"]
    hist = (_long(pop, features, [LABEL]).groupBy(*keys, "value").agg(F.count("*").alias("cnt"))
            .checkpoint(eager=True))
    moments = hist.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spread = hist.join(F.broadcast(moments.select(*keys, "n", "mean")), keys).groupBy(*keys).agg(
        F.when(F.first("n") > 1, F.sqrt(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2)
                                       / (F.first("n") - 1))).alias("sd"))
    quarts = quantiles_from_histogram(hist, keys, "value", QUARTILES)
    bounds = moments.select(*keys, F.col("min").alias("_lo"), F.col("max").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width * bins), F.lit(bins - 1))).cast("int")
    counts = (
        hist.join(F.broadcast(bounds), keys)
        .groupBy(*keys, bucket.alias("bin")).agg(F.sum("cnt").alias("c"))
        .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("_m"))
    )
    histogram = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                            lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("bigint"))
    return moments.join(spread, keys).join(quarts, keys).join(counts, keys).select(
        F.col(LABEL).cast("int").alias(LABEL), "feature", F.col("n").cast("bigint").alias("n"), "mean", "sd",
        "min", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max",
        histogram.alias("hist"),
    )


def outlier_filter(pop: DataFrame, columns: Sequence[str] = ("kills", "damageDealt", "headshotKills"),
                   factor: float = 1.5, key: str = "row_id") -> DataFrame:
    """Rows whose chosen columns all lie within their class's interquartile fences.

    Opt-in: cheaters are often the outliers. Quartiles are exact (distributed running
    counts over a value histogram); the fences are one row per class and column and are
    broadcast to the scan.
    """
    columns = list(columns)
    clean = _clean(pop, columns, [key, LABEL])
    quarts = exact_quantiles(_long(pop, columns, [LABEL]), [LABEL, "feature"], "value", (0.25, 0.75))
    iqr = F.col("q_1") - F.col("q_0")
    fences = quarts.groupBy(LABEL).agg(*[
        F.max(F.when(F.col("feature") == c, F.col(f"q_{i}") + s * factor * iqr)).alias(f"_{n}_{c}")
        for c in columns for i, s, n in ((0, -1.0, "lo"), (1, 1.0, "hi"))])
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull() & F.col(c).between(F.col(f"_lo_{c}"), F.col(f"_hi_{c}"))
    return clean.join(F.broadcast(fences), LABEL, "inner").where(keep).select(key)
