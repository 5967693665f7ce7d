"""Name suggestions, score explanations and connected groups against plain versions, on made-up rows."""

import random

import numpy as np

from matchguard.config import SERVING_FEATURES
from matchguard.operators import companions, explanation, groups
from matchguard.plans import models


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_credits_add_up_to_the_forests_probability(spark, tmp_path):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 9, (600, len(SERVING_FEATURES))).astype(float)
    values[:, 5] = 3  # never split on
    rows = spark.createDataFrame([(i, *v, int(v[7] + v[3] > 9), 1 + i % 3) for i, v in enumerate(values.tolist())],
                                 ", ".join(["row_id int", *[f"{f} double" for f in SERVING_FEATURES], "banned int, copies bigint"]))
    path = models.save_model(models.classifier_pipeline("rf", SERVING_FEATURES, {"numTrees": 7, "maxDepth": 4}).fit(rows), f"{tmp_path}/rf")
    told = explanation.explain_scores(rows, explanation.forest_nodes(spark, path), SERVING_FEATURES, ["row_id"]).toPandas()
    want = models.banned_probability(models.load_model(path), rows, SERVING_FEATURES).toPandas().set_index("row_id")["probability"]
    assert len(told) == 600 * len(SERVING_FEATURES) and told["baseline"].nunique() == 1
    each = told.groupby("row_id")
    assert np.allclose(each["probability"].first(), want.sort_index(), atol=1e-9)
    assert np.allclose(each["contribution"].sum() + each["baseline"].first(), want.sort_index(), atol=1e-9)
    assert (told[told["feature"] == SERVING_FEATURES[5]]["contribution"] == 0).all()
    assert told.groupby("feature")["contribution"].agg(lambda c: c.abs().mean()).idxmax() in (SERVING_FEATURES[3], SERVING_FEATURES[7])


def test_a_long_chain_is_one_group(spark):
    chain = [f"n{i:03}" for i in range(60)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), ("x", "y"), ("y", "x"), ("z", "z")], "a string, b string")
    got = {r.member: r.group_id for r in groups.connected_groups(links).collect()}
    assert got == {c: "n000" for c in chain} | {"x": "x", "y": "x"}
    assert groups.connected_groups(links.limit(0)).collect() == []


def test_companions_share_half_of_both_players_matches(spark):
    matches = {"a": range(4), "b": range(2, 6), "c": range(5, 7), "busy": range(40), "once": [1], "d": [5, 6]}
    parts = spark.createDataFrame([(f"m{m}", p) for p, played in matches.items() for m in played], "match_id string, playerId string")
    assert {tuple(r) for r in companions.companion_links(parts).collect()} == {("a", "b"), ("c", "d")}
    banned = spark.createDataFrame([("b",), ("busy",)], "playerId string")
    got = {tuple(r) for r in companions.player_groups(parts, banned).collect()}
    assert got == {("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 2, 0), ("d", "c", 2, 0)}
