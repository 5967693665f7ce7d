import numpy as np
import pandas as pd
import pytest

from matchguard.functions.stats import t_two_sided
from matchguard.operators.cohorts import feature_correlations


def test_student_t_tail_known_values():
    assert abs(t_two_sided(2.0, 10) - 0.07338803477074045) < 1e-12
    assert abs(t_two_sided(1.0, 1) - 0.5) < 1e-12
    assert abs(t_two_sided(0.0, 5) - 1.0) < 1e-12
    assert t_two_sided(None, 3) is None


def _brute_force_tail(t, df, n=400001):
    import math

    import numpy as np

    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    u = np.linspace(0.0, 1.0, n)[:-1]
    x = abs(t) + u / (1.0 - u)
    pdf = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df)) / (1.0 - u) ** 2
    h = u[1] - u[0]
    return 2.0 * h * (pdf.sum() - 0.5 * pdf[0])


def test_student_t_tail_against_numeric_integration():
    for t, df in [(0.3, 2.5), (1.7, 7.0), (3.2, 40.0), (2.1, 205.4), (4.0, 11354.0)]:
        assert abs(t_two_sided(t, df) - _brute_force_tail(t, df)) < 1e-6


def test_correlations_over_many_tasks_equal_those_of_whole_columns(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"x": rng.normal(1e6, 1, 500), "z": np.full(500, 0.1), "banned": rng.integers(0, 2, 500)})
    rows["y"] = rows["x"] * 2 + rng.normal(0, 1, 500)
    rows.loc[::7, "y"] = np.nan
    rows.loc[:399, "w"] = np.nan
    rows.loc[400:, "w"] = rng.normal(0, 1, 100)
    df = spark.createDataFrame(rows).repartition(7)
    got = {(r.feature_a, r.feature_b): (r.n, r.r) for r in feature_correlations(df, ["x", "y", "z", "w"]).collect()}
    assert len(got) == 10
    for (a, b), (n, r) in got.items():
        both = rows[[a, b]].dropna()
        assert n == len(both)
        assert r is None if "z" in (a, b) else r == pytest.approx(both[a].corr(both[b]), abs=1e-7)
    none = feature_correlations(df.where("x < 0"), ["x", "y"]).collect()
    assert [(r.n, r.r) for r in none] == [(0, None)] * 3
