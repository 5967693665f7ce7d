"""Trainer jobs: training rows, splits, folds, rebalancing, tuning and evaluation.

Order of steps: split first, then rebalance only the training part (and, inside
cross-validation, only the training folds), so no copy of a held-out row ever reaches a
fit. Only counts, settings and fitted models reach the driver.
"""

from __future__ import annotations

import itertools
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_SEED, RANK_FEATURES, TRAINING_FEATURES
from matchguard.functions.columns import all_present
from matchguard.operators import evaluation, sampling, smote as smote_op, training, tuning
from matchguard.operators.matches import eligible_participants
from matchguard.plans import models
from matchguard.session import read_parquet_if_present, scratch_path, work_root
from matchguard.sources.tables import read_table

KEYS = ["record_id", "pos"]

# The tuning grid: 3 x 3 x 3 x 2 x 2 x 3 = 324 settings.
GRID = {
    "trees": [50, 100, 200],
    "depth": [3, 5, 10],
    "rate": [0.01, 0.1, 0.2],
    "row_share": [0.8, 1.0],
    "feature_share": [0.8, 1.0],
    "min_gain": [0.0, 0.1, 0.3],
}
SEARCH_SIZE = 50
# The grid's minimum split gain is a loss reduction of second-order boosting; MLlib's
# information gain on pseudo-residuals is about a hundred times smaller for the same cut.
GAIN_SCALE = 0.01


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_records")


def read_training_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training records as the trainer receives them: JSON files, one folder per
    input (normal and banned), read back with the explicit schema. The label is the
    folder a record came from; nothing in the record says it.

    Columns: record_id, source, match_id, participants.
    """
    from matchguard.sources.files import read_training_json as read_json

    root = scratch_path(spark, "training-json")
    records = _records(spark, tables_dir)
    for source in training.LABELS:
        records.where(F.col("source") == source).drop("source").write.mode("overwrite").json(f"{root}/{source}")
    parts = [read_json(spark, [f"{root}/{source}"], multi_line=False).withColumn("source", F.lit(source))
             for source in training.LABELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("record_id", "source", "match_id", "participants")


def explode_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per participant of every training record, before any cleaning."""
    return training.explode_participants(_records(spark, tables_dir))


def label_and_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants labeled by input and concatenated by name."""
    return training.label_and_union(_records(spark, tables_dir)).select("record_id", "pos", "playerId", "banned")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled, cleaned, rank-inverted training rows, written once as a table.

    Writing the rows cuts the lineage: every later step (split, folds, fits) reads the
    table instead of re-parsing the records, and survives the loss of an executor.
    """
    rows = training.prepare_training_rows(_records(spark, tables_dir))
    path = scratch_path(spark, "training-rows")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, as written to the training table."""
    return training_rows(spark, tables_dir)


def label_stored_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected matches as labeled training rows, written as a table for the trainer
    with the rows per class beside it."""
    parts = eligible_participants(read_table(spark, tables_dir, "match_docs"), TRAINING_FEATURES)
    path = scratch_path(spark, "labeled-matches")
    training.label_participants(parts, read_table(spark, tables_dir, "player_lookups")).write.parquet(path)
    rows = spark.read.parquet(path)
    rows.groupBy("banned").count().coalesce(1).write.parquet(f"{path}-classes")
    return rows


def _balance(rows: DataFrame, weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    agg = rows.agg(F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total"),
                   F.coalesce(F.sum(F.when(F.col("banned") == 0, w).otherwise(0)), F.lit(0)).cast("bigint").alias("normal"),
                   F.coalesce(F.sum(F.when(F.col("banned") == 1, w).otherwise(0)), F.lit(0)).cast("bigint").alias("banned"))
    return agg.select("total", "normal", "banned",
                      F.try_divide(F.col("normal").cast("double"), F.col("banned").cast("double")).alias("ratio"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class and the normal-to-banned ratio of the training rows."""
    return _balance(training_rows(spark, tables_dir))


def class_balance_rebalanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts over the rebalanced training part, each row counted per copy."""
    rows = sampling.rebalanced_training_split(training_rows(spark, tables_dir), KEYS)
    return _balance(rows, "copies")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test part of every training row."""
    return sampling.train_test_split(training_rows(spark, tables_dir), KEYS).select(*KEYS, "part")


def _train_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = sampling.train_test_split(training_rows(spark, tables_dir), KEYS)
    return split.where(F.col("part") == "train").drop("part")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold of every training-part row, stratified by class."""
    return sampling.stratified_folds(_train_part(spark, tables_dir), KEYS).select(*KEYS, "fold")


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every training row after oversampling the banned class (all rows)."""
    rows = sampling.oversample_minority(training_rows(spark, tables_dir), KEYS)
    return rows.select(*KEYS, "banned", "copies")


def rebalanced_training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every training-part row, rebalanced after the split."""
    rows = sampling.rebalanced_training_split(training_rows(spark, tables_dir), KEYS)
    return rows.select(*KEYS, "banned", "copies")


def smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic banned rows for the training part, by SMOTE."""
    return smote_op.smote(_train_part(spark, tables_dir), TRAINING_FEATURES, KEYS)


def raw_rank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with raw ranks (the saved pipeline inverts them itself)."""
    rows = training.label_and_union(_records(spark, tables_dir))
    complete = rows.where(all_present(TRAINING_FEATURES))
    for r in RANK_FEATURES:
        complete = complete.where(F.col(r) != 0)
    path = scratch_path(spark, "training-raw")
    complete.select(*KEYS, *TRAINING_FEATURES, "banned").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def grid_settings(grid: dict = GRID) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def draw_settings(n: int = SEARCH_SIZE, seed: int = DEFAULT_SEED, grid: dict = GRID) -> list[dict]:
    """``n`` distinct grid settings, a fixed function of the seed."""
    def key(s: dict) -> int:
        return sha256(f"{seed}:search:{sorted(s.items())}".encode()).hexdigest()
    return sorted(grid_settings(grid), key=key)[:n]


def gbt_params(setting: dict) -> dict:
    return {"maxIter": int(setting["trees"]), "maxDepth": int(setting["depth"]),
            "stepSize": float(setting["rate"]), "subsamplingRate": float(setting["row_share"]),
            "featureSubsetStrategy": "all" if setting["feature_share"] >= 1.0 else str(setting["feature_share"]),
            "minInfoGain": float(setting["min_gain"]) * GAIN_SCALE}


SEARCH_SCHEMA = ("trees int, depth int, rate double, row_share double, feature_share double, "
                 "min_gain double, mean_auc double, rank int")


def _tuned(spark: SparkSession, tables_dir: str, n: int, seed: int, store: str | None):
    """The split rows, the ranked settings and the path of the best setting's model.

    ``store`` keeps fold results, settings and model by what the training rows are, so the
    same rows are never searched or refit twice and other rows never get their results.
    """
    rows = sampling.train_test_split(raw_rank_rows(spark, tables_dir), KEYS, seed)
    train = rows.where(F.col("part") == "train").drop("part")
    content = train.agg(F.count("*"), F.bit_xor(F.xxhash64(*train.columns)), F.sum(F.hash(*train.columns))).first()
    place = f"{store or work_root(spark) + '/settings-search'}/{sha256(f'{seed}:{tuple(content)}'.encode()).hexdigest()[:16]}"
    model_path, table_path = f"{place}/model-{n}", f"{place}/settings-{n}"
    table = read_parquet_if_present(spark, table_path)  # written last, so the model is whole
    if table is None:
        settings = draw_settings(n, seed)
        folded = sampling.stratified_folds(train, KEYS, seed=seed)
        results = tuning.cross_validate(folded, TRAINING_FEATURES, KEYS, settings, f"{place}/folds", seed=seed)
        ranked = tuning.ranked_settings(results, settings)
        best = models.classifier_pipeline("gbt", TRAINING_FEATURES, gbt_params(ranked[0]), invert_ranks=True, seed=seed)
        balanced = sampling.oversample_minority(train, KEYS, seed=seed).withColumn("row", F.xxhash64(*KEYS))
        models.save_model(best.fit(models.fixed_partitions(balanced, "row")), model_path)
        spark.createDataFrame([tuple(r[c] for c in [*GRID, "mean_auc", "rank"]) for r in ranked],
                              SEARCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(table_path)
        table = spark.read.parquet(table_path)
    return rows, table, model_path


def random_search(spark: SparkSession, tables_dir: str, n: int = SEARCH_SIZE, seed: int = DEFAULT_SEED,
                  store: str | None = None) -> DataFrame:
    """50 grid settings of the boosted trees ranked by mean 3-fold AUC; the best is refit
    on all training rows and saved.

    Fold results are kept in the folder ``store``, by default one of this session: a search
    that was stopped goes on where it was, and the trainer takes over a finished one.
    """
    return _tuned(spark, tables_dir, n, seed, store)[1]


def train_abuse_classifier(spark: SparkSession, tables_dir: str, n: int = SEARCH_SIZE, seed: int = DEFAULT_SEED,
                           store: str | None = None) -> DataFrame:
    """End-to-end training: split, rebalance, tune, refit, evaluate on held-out rows.

    The model, the tried settings, the test confusion counts and ROC points are written to
    ``store`` (see ``random_search``). Returns one row per held-out metric.
    """
    rows, _, path = _tuned(spark, tables_dir, n, seed, store)
    model = models.load_model(path)
    test = models.banned_probability(model, rows.where(F.col("part") == "test"), TRAINING_FEATURES, "score")
    written = scratch_path(spark, "test-scores")
    test.select("banned", "score").write.parquet(written)
    test = spark.read.parquet(written)
    cells = evaluation.confusion_matrix(test, "banned", "score")
    metrics = evaluation.classification_metrics(cells)
    auc = evaluation.roc_auc(test, "banned", "score")
    cells.write.mode("overwrite").parquet(f"{path}-confusion")
    evaluation.roc_curve(test, "banned", "score").write.mode("overwrite").parquet(f"{path}-roc")
    wide = metrics.withColumn("_k", F.lit(0)).join(auc.withColumn("_k", F.lit(0)), "_k")
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
        for m, c in [("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall"),
                     ("f1", "f1"), ("error_rate", "error_rate"), ("roc_auc", "auc")]])))
