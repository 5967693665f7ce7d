"""Ranks against large populations via distributed running sums.

A running sum over one ordered window puts a whole group in one task. Here the values
are first reduced to a histogram (one row per distinct value, partially aggregated on
the map side), range-partitioned so every task holds one contiguous slice of values,
and cut from its lineage with a reliable checkpoint so the slice boundaries are fixed.
Each task then sums its slice; the offsets of earlier slices come from a table with one
row per (group, slice), whose size is bounded by the number of groups times the number
of shuffle partitions, so it is broadcast.

Groups must be few (features, models); values may be as many as the data holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchguard.functions.columns import nan_to_null
from matchguard.session import work_root


def running_totals(hist: DataFrame, groups: Sequence[str], value: str,
                   weights: Sequence[str]) -> DataFrame:
    """For a histogram of (groups, value, weights...) rows, adds for each weight ``w``:

    * ``cum_<w>``: the sum of ``w`` over rows of the same group with a value at or below
      this row's value (ties included), and
    * ``tie_<w>``: the sum of ``w`` over rows of the same group with exactly this value.

    Several rows may share a value; any other columns are carried through.
    """
    groups, weights = list(groups), list(weights)
    if not groups:
        return running_totals(hist.withColumn("_all", F.lit(0)), ["_all"], value, weights).drop("_all")
    spark = hist.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        hist.repartitionByRange(n, *[F.col(g) for g in groups], F.col(value))
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sliced.groupBy(*groups, "_slice").agg(*[F.sum(w).alias(w) for w in weights])
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_slice",
        *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
    )
    ordered = Window.partitionBy("_slice", *groups).orderBy(value)
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    joined = sliced.join(F.broadcast(offsets), [*groups, "_slice"], "inner")
    out = joined
    for w in weights:
        out = out.withColumns({
            f"cum_{w}": F.sum(w).over(upto) + F.col(f"_off_{w}"),
            f"tie_{w}": F.sum(w).over(same),
        })
    return out.drop("_slice", *[f"_off_{w}" for w in weights])


def sums_before(rows: DataFrame, group: str, order: Sequence[str], sums: Mapping[str, Column],
                least: Mapping[str, Column]) -> DataFrame:
    """Running sums within many groups, of which some may be very large.

    Adds for each of ``sums`` ``before_<name>``, over the group's earlier rows in ``order``,
    and ``all_<name>``, over the whole group; for each of ``least`` its smallest value in the
    group. Rows are cut into slices by group and order, so a large group is spread over many
    tasks. Only groups that a slice border cuts need totals of other slices: at most two
    rows for each border, which are broadcast.
    """
    spark = rows.sparkSession
    work_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    given = rows.withColumns({f"_{c}": v for c, v in {**sums, **least}.items()})
    sliced = given.repartitionByRange(n, group, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    totals = sliced.groupBy(group, "_slice").agg(*[F.sum(f"_{c}").alias(c) for c in sums], *[F.min(f"_{c}").alias(c) for c in least])
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (totals.withColumn("_slices", F.count("*").over(whole)).select(
        group, "_slice", "_slices", *[F.sum(c).over(earlier).alias(f"_off_{c}") for c in sums],
        *[F.sum(c).over(whole).alias(f"_sum_{c}") for c in sums], *[F.min(c).over(whole).alias(f"_least_{c}") for c in least])
        .where("_slices > 1").drop("_slices"))
    here = Window.partitionBy("_slice", group)
    above = here.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    found = sliced.join(F.broadcast(cut), [group, "_slice"], "left").select(
        *rows.columns,
        *[(F.coalesce(F.sum(f"_{c}").over(above), zero) + F.coalesce(f"_off_{c}", zero)).alias(f"before_{c}") for c in sums],
        *[F.coalesce(F.col(f"_sum_{c}"), F.sum(f"_{c}").over(here)).alias(f"all_{c}") for c in sums],
        *[F.coalesce(F.col(f"_least_{c}"), F.min(f"_{c}").over(here)).alias(c) for c in least])
    return found


def population_percentile(means: DataFrame, population: DataFrame, features: Sequence[str],
                          key: str = "playerId") -> DataFrame:
    """Percentile rank of each (key, feature) mean among the population's rows.

    With ``L`` population values below the mean, ``R`` at or below it and ``n`` non-null
    values: ``50 * (L + R + [R > L]) / n`` (ties averaged, as in a rank-kind percentile
    of score). Features the population lacks are skipped.

    Each distinct mean enters the histogram once, with weight 0, and its percentile is
    joined back to all who share it. The means are checkpointed first, so the (possibly
    expensive) plan behind them is evaluated once.

    Columns: key, feature, mean, percentile.
    """
    feats = [f for f in features if f in population.columns]
    pop_hist = (
        population.select(*[nan_to_null(F.col(f).cast("double")).alias(f) for f in feats])
        .unpivot([], feats, "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.count("*").alias("cnt"))
    )
    work_root(means.sparkSession)
    asked = (means.where(F.col("feature").isin(feats) & F.col("mean").isNotNull())
             .select(key, "feature", F.col("mean").alias("value")).checkpoint())
    probes = asked.select("feature", "value").distinct().withColumn("cnt", F.lit(0).cast("bigint"))
    cum = running_totals(pop_hist.unionByName(probes), ["feature"], "value", ["cnt"])
    sizes = pop_hist.groupBy("feature").agg(F.sum("cnt").alias("n"))
    ranked = cum.where(F.col("cnt") == 0).join(F.broadcast(sizes), "feature", "inner")
    below = F.col("cum_cnt") - F.col("tie_cnt")
    upto = F.col("cum_cnt")
    pct = F.lit(50.0) * (below + upto + F.when(upto > below, 1).otherwise(0)) / F.col("n")
    ranks = ranked.select("feature", "value", pct.alias("percentile"))
    return asked.join(ranks, ["feature", "value"]).select(key, "feature", F.col("value").alias("mean"), "percentile")


def quantiles_from_histogram(hist: DataFrame, groups: Sequence[str], value: str,
                             probs: Sequence[float], count: str = "cnt") -> DataFrame:
    """Linearly interpolated quantiles per group of a (groups, value, count) histogram.

    With the sorted values v0..v(n-1) and h = p (n - 1), the quantile is
    v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]). The order statistics are
    located by running counts, so no group is ever gathered in one task; the ranks wanted
    form a small table (groups x probs x 2) that is broadcast.

    Columns: groups..., q_<i> for each probability in order.
    """
    groups = list(groups)
    if not groups:
        whole = quantiles_from_histogram(hist.withColumn("_all", F.lit(0)), ["_all"], value, probs, count)
        return whole.drop("_all")
    h = hist.select(*groups, value, F.col(count).alias("_cnt"))
    cum = running_totals(h, groups, value, ["_cnt"])
    sizes = h.groupBy(*groups).agg(F.sum("_cnt").alias("_n"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        wanted.append(F.struct(F.lit(i).alias("_q"), lo.alias("_r"), (pos - lo).alias("_frac"),
                               F.lit(0).alias("_hi")))
        wanted.append(F.struct(F.lit(i).alias("_q"), F.least(lo + 1, F.col("_n") - 1).alias("_r"),
                               (pos - lo).alias("_frac"), F.lit(1).alias("_hi")))
    targets = sizes.select(*groups, F.inline(F.array(*wanted)))
    located = cum.join(F.broadcast(targets), groups, "inner").where(
        (F.col("cum__cnt") - F.col("_cnt") <= F.col("_r")) & (F.col("_r") < F.col("cum__cnt")))
    per_q = located.groupBy(*groups, "_q").agg(
        F.max(F.when(F.col("_hi") == 0, F.col(value))).alias("_lo_v"),
        F.max(F.when(F.col("_hi") == 1, F.col(value))).alias("_hi_v"),
        F.max("_frac").alias("_frac"))
    q = F.col("_lo_v") + F.col("_frac") * (F.col("_hi_v") - F.col("_lo_v"))
    return per_q.groupBy(*groups).agg(*[F.max(F.when(F.col("_q") == i, q)).alias(f"q_{i}")
                                        for i in range(len(probs))])


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """``quantiles_from_histogram`` over the non-null values of ``value`` in ``df``."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
            .agg(F.count("*").alias("cnt")))
    return quantiles_from_histogram(hist, groups, value, probs)
