"""Results do not depend on how the input is partitioned."""

import os

from pyspark.sql import functions as F
from matchguard.operators import cohorts, history, ranking, risk
from matchguard.sources.tables import read_table

from .helpers import rows_of


def _both(spark, small_dir, name):
    df = read_table(spark, small_dir, name)
    return df, df.repartition(7).sortWithinPartitions(F.rand(3))


def test_distributions_and_quantiles(spark, small_dir):
    a, b = _both(spark, small_dir, "population")
    assert rows_of(cohorts.feature_distributions(a)) == rows_of(cohorts.feature_distributions(b))
    assert rows_of(cohorts.outlier_filter(a)) == rows_of(cohorts.outlier_filter(b))
    qa = ranking.exact_quantiles(a.select("kills"), [], "kills", (0.1, 0.5, 0.9))
    qb = ranking.exact_quantiles(b.select("kills"), [], "kills", (0.1, 0.5, 0.9))
    assert rows_of(qa) == rows_of(qb)


def test_history_and_summary(spark, small_dir):
    la, lb = _both(spark, small_dir, "player_lookups")
    da, db = _both(spark, small_dir, "match_docs")
    ha, hb = history.player_match_history(la, da), history.player_match_history(lb, db)
    assert rows_of(ha) == rows_of(hb)
    sa = ha.withColumns({"score_a": F.col("kills") / 10.0, "score_b": F.col("DBNOs") / 10.0})
    sb = hb.withColumns({"score_a": F.col("kills") / 10.0, "score_b": F.col("DBNOs") / 10.0})
    assert rows_of(risk.summarize_risk(sa)) == rows_of(risk.summarize_risk(sb))
    assert os.environ.get("TEST_DATA_DIR")
