"""Calibration, breaks, drift and the ban backtest against plain versions, on made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from matchguard.operators import calibration, monitoring

START = datetime(2026, 3, 1)


def plain_isotonic(rows):
    """Score -> rate by the min-max formula: the largest mean from a start up to the score,
    each as small as an end at or after it makes it."""
    count = defaultdict(lambda: [0, 0])
    for score, banned in rows:
        count[score][0] += 1
        count[score][1] += banned
    s = sorted(count)
    mean = lambda a, b: sum(count[x][1] for x in s[a:b + 1]) / sum(count[x][0] for x in s[a:b + 1])
    return {x: (*count[x], max(min(mean(a, b) for b in range(i, len(s))) for a in range(i + 1))) for i, x in enumerate(s)}


def test_calibrated_rates_equal_plain_isotonic_regression(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), rng.choice([None, 0.5, 0.7]), None) for _ in range(800)]
    rows = [(a, b, c, int(rng.random() < (a if a < 0.6 else 0.3))) for a, b, c in rows] + [(float("nan"), None, None, 1)]
    df = spark.createDataFrame(rows, "a double, b double, c double, banned int")
    scores = {"one": "a", "two": "b", "none": "c"}
    want = {(m, x): v for m, i in (("one", 0), ("two", 1))
            for x, v in plain_isotonic([(r[i], r[3]) for r in rows if r[i] is not None and r[i] == r[i]]).items()}
    for given in (df.repartition(7), df.union(df)):
        got = {(r.model, r.score): (r.rows, r.banned_rows, r.ban_rate) for r in calibration.calibrated_rates(given, scores).collect()}
        assert got.keys() == want.keys()
        assert all(got[k][2] == pytest.approx(want[k][2]) for k in want)
    small = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "s double, banned int")
    rates = lambda df: [r.ban_rate for r in calibration.calibrated_rates(df, {"m": "s"}).orderBy("score").collect()]
    assert rates(small) == [0, 0.5, 0.5, 1]
    assert rates(small.where("banned = 1")) == [1, 1] and rates(small.where("banned = 0")) == [0, 0]
    assert rates(small.limit(0)) == []


def plain_break(values):
    """First row after the split with the least squared deviation, trying every split."""
    off = lambda v: sum((x - sum(v) / len(v)) ** 2 for x in v)
    tried = [(round(off(values[:i]) + off(values[i:]), 6), i) for i in range(3, len(values) - 2)]
    return min(tried)[1] if tried and len(set(values)) > 1 else None


def test_breaks_equal_trying_every_split(spark):
    """One player has most rows, some have ties, equal values or too few matches."""
    rng = random.Random(7)
    players = {f"p{i}": [float(rng.randint(1, 9)) for _ in range(rng.randint(4, 15))] for i in range(30)}
    players |= {"most": [rng.gauss(100, 9) for _ in range(700)] + [rng.gauss(130, 9) for _ in range(300)],
                "same": [5.5] * 9, "tie": [1.0, 1.0, 1.0, 9.0, 1.0, 1.0, 1.0], "few": [1.0, 2.0, 3.0, 90.0, 90.0],
                "told": [10.0, 12.0, 11.0, 90.0, 95.0, 91.0, 93.0], "fall": [9.0, 9.1, 9.2, 9.0, 0.1, 0.2, 0.1]}
    rows = [(p, f"m{i:04}", START + timedelta(hours=i // 2), v) for p, vs in players.items() for i, v in enumerate(vs)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "playerId string, match_id string, createdAt timestamp, damageDealt double")
    want = {p: (len(v), f"m{i:04}", np.mean(v[:i]), np.mean(v[i:])) for p, v in players.items() if (i := plain_break(v))}
    for given in (df, df.withColumn("damageDealt", df["damageDealt"] * 8)):
        got = {r.playerId: r for r in monitoring.performance_breaks(given).collect()}
        assert {p: (r.matches, r.break_match_id) for p, r in got.items()} == {p: v[:2] for p, v in want.items()}
    got = {r.playerId: r for r in monitoring.performance_breaks(df).collect()}
    assert all((r.mean_before, r.mean_after) == pytest.approx(want[p][2:]) for p, r in got.items())
    assert got["told"].break_match_id == "m0003" and got["told"].break_at == START + timedelta(hours=1)


def test_drift_equals_plain_distances(spark):
    rng = random.Random(5)
    value = lambda: rng.choice([None, float("nan"), *map(float, range(9))])
    served = [(f"2026-0{rng.randint(1, 3)}", value(), None) for _ in range(200)] + [("2026-04", None, 3.0)]
    known = [(value() or 0.0, value()) for _ in range(300)]
    got = monitoring.serving_drift(spark.createDataFrame(served, "month string, a double, b double"),
                                   spark.createDataFrame(known, "a double, b double"), ["a", "b"]).collect()
    keep = lambda vs: [v for v in vs if v is not None and v == v]
    assert len(got) == 8
    for r in got:
        i = "ab".index(r.feature)
        ours, theirs = keep(s[1 + i] for s in served if s[0] == r.month), keep(k[i] for k in known)
        assert r.n == len(ours) and r.reference_mean == pytest.approx(np.mean(theirs))
        if not ours:
            assert r.mean is None and r.distance is None
            continue
        share = lambda vs, x: sum(v <= x for v in vs) / len(vs)
        assert r.mean == pytest.approx(np.mean(ours))
        assert r.distance == pytest.approx(max(abs(share(ours, x) - share(theirs, x)) for x in ours + theirs))


LOOKUPS = ("request_id bigint, platform string, requested_at timestamp, status int, data array<struct<id string, "
           "attributes struct<name string, banType string>, relationships struct<matches struct<data array<struct<id string>>>>>>")


def plain_backtest(items, matches, cutoffs):
    """Every cutoff worked out anew from the whole history."""
    found = {}
    for c in cutoffs:
        risks = {}
        for p in {i[0] for i in items}:
            past = sorted((t, r) + (b,) for q, t, r, b in items if q == p and t < c)
            later = [b for q, t, _, b in items if q == p and t >= c]
            scores = [s for q, t, s in matches if q == p and t < c and s is not None]
            if past and later and scores and past[-1][2] in (None, "Innocent"):
                risks[p] = (sum(scores) / len(scores), any(b not in (None, "Innocent") for b in later))
        pairs = [(a > b) + (a == b) / 2 for a, x in risks.values() if x for b, y in risks.values() if not y]
        high = [x for s, x in risks.values() if s >= 0.5]
        found[c] = (len(risks), sum(x for _, x in risks.values()), len(high), sum(high), np.mean(pairs) if pairs else None)
    return found


def test_backtest_equals_working_out_every_cutoff(spark):
    rng = random.Random(11)
    time = lambda: START + timedelta(days=rng.randint(0, 150), hours=rng.randint(0, 23))
    items = [(f"p{rng.randint(0, 40)}", time(), i, rng.choice([None, "Innocent", "Innocent", "TemporaryBan"])) for i in range(300)]
    matches = [(f"p{rng.randint(0, 45)}", time(), rng.choice([None, 0.25, 0.5, 0.75, 1.0])) for _ in range(400)]
    item = lambda p, ban: (p, ("n", ban), None)
    rows = [(r, "steam", t, 200, [item(p, b)]) for p, t, r, b in items] + [(999, "steam", START - timedelta(days=90), 429, None)]
    lookups, scored = spark.createDataFrame(rows, LOOKUPS), spark.createDataFrame(matches, "playerId string, landed_at timestamp, s double")
    cutoffs = [datetime(2026, m, 1) for m in range(4, 1 + max(i[1] for i in items).month)]
    want = plain_backtest(items, matches, cutoffs)
    run = lambda a, b: {r.cutoff: tuple(r)[2:] for r in monitoring.ban_backtest(a, b, {"a": "s"}).collect()}
    got = run(lookups, scored)
    assert got.keys() == want.keys()
    assert all(got[c][:4] == want[c][:4] and got[c][4] == pytest.approx(want[c][4]) for c in want)
    early = run(lookups, scored.where("landed_at < '2026-05-20'"))
    assert all(early[c] == got[c] for c in cutoffs if c < datetime(2026, 5, 20))
    assert set(run(lookups, scored.limit(0)).values()) == {(0, 0, 0, 0, None)}
    assert run(lookups.limit(0), scored) == {}
