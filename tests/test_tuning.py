"""The settings search: fits, exact AUC, and stopping and going on."""

import numpy as np
import pytest
from matchguard.plans import trainer


@pytest.fixture(scope="module")
def points():
    """Made-up rows whose label follows from two columns together."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(1500, 4)).round(1)
    label = (values[:, 0] * values[:, 1] + rng.normal(size=1500) / 3 > 1).astype(int)
    return values, label


def setting(**changed):
    return {"trees": 20, "depth": 3, "rate": 0.2, "row_share": 0.8, "feature_share": 1.0, "min_gain": 0.0, **changed}


def test_the_full_search_has_distinct_settings():
    assert len({tuple(sorted(s.items())) for s in trainer.draw_settings(50)}) == 50
