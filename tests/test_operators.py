"""Edge cases of single operators on small frames built here; every row is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from matchguard.operators import profiles, ranking, risk, sampling, training
from matchguard.operators.matches import activity_filter, participant_stats


def test_ban_status_treats_missing_as_innocent(spark):
    lookups = spark.createDataFrame(
        [(1, "steam", 200, [("player", "p1", ("a", "Innocent", None, None), None),
                            ("player", "p2", None, None),
                            ("player", "p3", ("c", None, None, None), None),
                            ("player", "p4", ("d", "PermanentBan", None, None), None)])],
        "request_id long, platform string, status int, data array<struct<type string, id string, "
        "attributes struct<name string, banType string, shardId string, titleId string>, "
        "relationships struct<matches struct<data array<struct<type string, id string>>>>>>",
    ).withColumn("requested_at", F.current_timestamp())
    got = {r.playerId: r.is_banned for r in profiles.ban_status(lookups).collect()}
    assert got == {"p1": False, "p2": False, "p3": False, "p4": True}


def test_explode_skips_null_and_empty_arrays(spark):
    schema = ("record_id long, source string, participants array<struct<playerId string, DBNOs long, "
              "assists long, boosts long, damageDealt double, headshotKills long, heals long, killPlace long, "
              "killStreaks long, kills long, longestKill double, rideDistance double, roadKills long, "
              "timeSurvived long, vehicleDestroys long, walkDistance double, winPlace long>>")
    row = ("x",) + (1,) * 3 + (1.0,) + (1,) * 5 + (1.0, 1.0, 1, 1, 1, 1.0, 1)
    records = spark.createDataFrame([(1, "normal", [row, row]), (2, "normal", []), (3, "banned", None)], schema)
    assert training.explode_participants(records).count() == 2


def test_activity_filter_limits(spark):
    df = spark.createDataFrame([(0.0, 900), (1.0, 239), (1.0, 240), (float("nan"), 900)],
                               "damageDealt double, timeSurvived long")
    assert [tuple(r) for r in activity_filter(df).collect()] == [(1.0, 240)]


def test_participant_stats_keeps_first_item_of_a_player(spark):
    df = spark.createDataFrame(
        [([("participant", (("p1", 1),)), ("roster", None), ("participant", (("p1", 2),)),
           ("participant", (("p2", 3),))],)],
        "included array<struct<type string, attributes struct<stats struct<playerId string, kills long>>>>")
    got = df.select(F.inline(participant_stats(F.col("included")))).collect()
    assert [(r.playerId, r.kills) for r in got] == [("p1", 1), ("p2", 3)]


def test_reciprocal_ranks(spark):
    pop = spark.createDataFrame([(1, 1, 4), (2, 4, 0), (3, 0, None)], "row_id long, killPlace long, winPlace long")
    got = {r.row_id: (r.killPlace_inv, r.winPlace_inv) for r in training.reciprocal_ranks(pop).collect()}
    assert got == {1: (1.0, 0.25), 2: (0.25, None), 3: (None, None)}


def test_label_and_union_aligns_by_name(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(4, 3)], "y int, x int")
    assert sorted(tuple(r) for r in a.unionByName(b).collect()) == [(1, 2), (3, 4)]


def test_risk_tiers_at_boundaries(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.69,), (0.7,), (None,)], "s double")
    assert [r.t for r in df.select(risk.risk_tier("s").alias("t")).collect()] == [
        "normal", "suspect", "suspect", "certain", None]


def test_summary_counts_null_scores_and_rounds_half_even(spark):
    rows = [("p", 0.5), ("p", 0.9), ("p", None)]
    rows += [("q", 0.9)] + [("q", 0.1)] * 7
    rows += [("r", 0.9)] * 23 + [("r", 0.1)] * 17
    df = spark.createDataFrame(rows, "playerId string, score_a double").withColumn("score_b", F.col("score_a"))
    got = {r.playerId: r for r in risk.summarize_risk(df).collect()}
    assert (got["p"].match_count, got["p"].avg_prediction_a, got["p"].positive_ratio_a) == (3, 0.7, 0.33)
    assert got["q"].positive_ratio_a == 0.12
    assert got["r"].positive_ratio_a == 0.57


def test_anomaly_flags_player_maximum(spark):
    df = spark.createDataFrame([("p", float(v)) for v in (1, 2, 3, 4, 100)] + [("q", 5.0)],
                               "playerId string, damageDealt double")
    got = risk.anomaly_flags(df, ["damageDealt"]).collect()
    flagged = sorted((r.playerId, r.damageDealt) for r in got if r.damageDealt_anomaly)
    assert flagged == [("p", 100.0), ("q", 5.0)]


def test_population_percentile_rank_kind(spark):
    pop = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 3, 4)], "kills double")
    means = spark.createDataFrame([("a", "kills", 3.0), ("b", "kills", 2.5), ("c", "kills", 0.0), ("d", "kills", 9.0)],
                                  "playerId string, feature string, mean double")
    got = {r.playerId: r.percentile for r in ranking.population_percentile(means, pop, ["kills"]).collect()}
    assert got == {"a": 70.0, "b": 40.0, "c": 0.0, "d": 100.0}


def test_running_totals_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(g, float(rnd.randint(0, 50)), rnd.randint(1, 3)) for g in ("x", "y") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, w long").groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r.g, r.v): r.cum_w for r in ranking.running_totals(df, ["g"], "v", ["w"]).collect()}
    for (g, v), cum in got.items():
        assert cum == sum(w for gg, vv, w in rows if gg == g and vv <= v)


def test_oversample_without_banned_rows_fails_clearly(spark):
    df = spark.createDataFrame([(1, 0)], "row_id long, banned int")
    with pytest.raises(ValueError, match="no banned rows"):
        sampling.oversample_minority(df, ["row_id"])


def test_oversample_total_close_to_majority(spark):
    df = spark.range(20000).select(F.col("id").alias("row_id"),
                                   F.when(F.col("id") % 97 == 0, 1).otherwise(0).alias("banned"))
    out = sampling.oversample_minority(df, ["row_id"])
    n0 = out.where("banned = 0").count()
    copies = out.where("banned = 1").agg(F.sum("copies")).first()[0]
    assert abs(copies - n0) <= 0.1 * n0


def test_split_and_folds_ignore_partitioning(spark):
    df = spark.range(30000).select(F.col("id").alias("k"), (F.col("id") % 50 == 0).cast("int").alias("banned"))
    a = sampling.stratified_folds(sampling.train_test_split(df, ["k"]), ["k"])
    rows = sorted(tuple(r) for r in a.collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "21")
    try:
        b = sampling.stratified_folds(sampling.train_test_split(df.repartition(13), ["k"]), ["k"])
        assert rows == sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    test_share = a.where("part = 'test'").count() / 30000
    assert abs(test_share - 0.3) < 0.02
    sizes = {(r.banned, r.fold): r["count"] for r in a.groupBy("banned", "fold").count().collect()}
    for label in (0, 1):
        vals = [sizes[(label, f)] for f in range(3)]
        assert max(vals) - min(vals) <= 1


def test_ratio_rounding_matches_numpy_for_small_counts(spark):
    import numpy as np

    cases = [(k, n) for n in range(1, 51) for k in range(n + 1)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = {(r.k, r.n): r.r for r in df.select(
        "k", "n", risk.round_half_even(F.col("k") / F.col("n")).alias("r")).collect()}
    assert all(got[(k, n)] == float(np.round(k / n, 2)) for k, n in cases)


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(v), 1) for v in (3, 1, 2, 2)], "v double, w long")
    got = sorted((r.v, r.cum_w, r.tie_w) for r in ranking.running_totals(df, [], "v", ["w"]).collect())
    assert got == [(1.0, 1, 1), (2.0, 3, 2), (2.0, 3, 2), (3.0, 4, 1)]


def test_players_who_share_a_mean_share_its_percentile(spark):
    population = spark.createDataFrame([(float(i % 5),) for i in range(100)], "kills double")
    means = spark.createDataFrame([(f"p{i}", "kills", 0.0) for i in range(50)] + [("q", "kills", 2.5)],
                                  "playerId string, feature string, mean double")
    got = {r.playerId: r.percentile for r in ranking.population_percentile(means, population, ["kills"]).collect()}
    assert len(got) == 51 and {got[f"p{i}"] for i in range(50)} == {50 * (0 + 20 + 1) / 100} and got["q"] == 60.0
