"""Classifiers of banned players: MLlib pipelines, training, saving, loading, scoring.

A fitted model is a ``PipelineModel`` that carries its own preprocessing (feature list,
optional rank inversion, vector assembly), so a reloaded model scores a batch or a
stream exactly as it was fitted. Rebalanced training rows are fitted with their copy
count as the row weight instead of physically repeating minority rows, which keeps the
training set at its natural size at any class ratio.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_SEED, RANK_FEATURES, SERVING_FEATURES
from matchguard.functions.columns import all_present
from matchguard.operators import isolation, sampling, training
from matchguard.session import path_exists, scratch_path, work_root
from matchguard.sources.tables import read_table

# Settings of the boosted trees the analyzer serves.
GBT_SETTINGS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8", "minInfoGain": 0.0}
# The forest's settings are our choice: the served forest came without them.
RF_SETTINGS = {"numTrees": 100, "maxDepth": 8, "featureSubsetStrategy": "sqrt", "subsamplingRate": 1.0}


#: Partitions of up to so many rows that a classifier is fitted on.
FEW_ROWS, FEW_PARTITIONS = 800_000, 8
#: More rows are dealt to a multiple of this number of partitions, each with at most so many rows.
FIT_PARTITIONS, FIT_ROWS = 24, 1_000_000


def _prepare_stage(features: Sequence[str], invert_ranks: bool) -> tuple[list, list[str]]:
    if not invert_ranks:
        return [], list(features)
    ranks = [r for r in RANK_FEATURES if r in features]
    exprs = ", ".join(f"try_divide(1.0, CAST({r} AS DOUBLE)) AS {r}_inv" for r in ranks)
    stage = SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")
    return [stage], [f"{f}_inv" if f in ranks else f for f in features]


def classifier_pipeline(kind: str, features: Sequence[str], settings: Mapping | None = None,
                        invert_ranks: bool = False, label: str = "banned",
                        weight: str | None = "copies", seed: int = DEFAULT_SEED) -> Pipeline:
    """Pipeline of optional rank inversion, vector assembly and a tree classifier.

    ``kind`` is 'gbt' (binary boosted trees with log loss) or 'rf' (random forest).
    Missing values are kept as NaN in the vector; scoring nulls their probability.
    """
    pre, cols = _prepare_stage(features, invert_ranks)
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    if kind == "gbt":
        params = {**GBT_SETTINGS, **(settings or {})}
        model = GBTClassifier(labelCol=label, featuresCol="features", lossType="logistic", seed=seed, **params)
    elif kind == "rf":
        params = {**RF_SETTINGS, **(settings or {})}
        model = RandomForestClassifier(labelCol=label, featuresCol="features", seed=seed, **params)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}; use 'gbt' or 'rf'")
    if weight:
        model.setWeightCol(weight)
    return Pipeline(stages=[*pre, assembler, model])


def banned_probability(model: PipelineModel, df: DataFrame, features: Sequence[str],
                       out: str = "probability") -> DataFrame:
    """Adds the class-banned probability; null when any feature is missing."""
    scored = model.transform(df)
    prob = F.when(all_present(features), vector_to_array(F.col("probability"))[1])
    keep = [c for c in df.columns]
    return scored.select(*keep, prob.alias(out))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def serving_split(spark: SparkSession, tables_dir: str, features: Sequence[str] = SERVING_FEATURES,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Complete population rows with ``part`` (train/test) keyed by row_id."""
    pop = read_table(spark, tables_dir, "population")
    complete = training.drop_incomplete(pop, features).select("row_id", *features, "banned")
    return sampling.train_test_split(complete, ["row_id"], seed)


def fit_partitions(rows: int) -> int:
    """How many partitions a classifier is fitted on.

    Boosted trees go over the rows for every level of every tree, hundreds of times, and each
    time a partition costs a task and a part of a shuffle. So partitions are few and large.
    """
    return FEW_PARTITIONS if rows <= FEW_ROWS else FIT_PARTITIONS * -(-rows // (FIT_PARTITIONS * FIT_ROWS))


def fixed_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by key into sorted partitions, whose number follows from the row count.

    Trees draw their samples by partition, so the fitted model depends on the rows alone
    and not on how many cores or input files there are.
    """
    return rows.repartition(fit_partitions(rows.count()), key).sortWithinPartitions(key)


def fit_serving_model(spark: SparkSession, tables_dir: str, kind: str,
                      seed: int = DEFAULT_SEED) -> tuple[PipelineModel, DataFrame, str]:
    """Fit one serving classifier on the rebalanced training part of the population.

    Returns the fitted model, the test rows and the path the model was saved to.
    """
    split = serving_split(spark, tables_dir, seed=seed).persist()
    train = sampling.oversample_minority(split.where(F.col("part") == "train"), ["row_id"], seed=seed)
    model = classifier_pipeline(kind, SERVING_FEATURES, seed=seed).fit(fixed_partitions(train, "row_id"))
    path = save_model(model, scratch_path(spark, f"model-{kind}"))
    split.unpersist()
    return model, split.where(F.col("part") == "test"), path


def _held_out_scores(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    model = serving_models(spark, tables_dir, kinds=[kind])[kind]
    test = serving_split(spark, tables_dir).where(F.col("part") == "test")
    scored = banned_probability(model, test, SERVING_FEATURES)
    return scored.select("row_id", "banned", "probability")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on the serving features; probabilities of the held-out rows."""
    return _held_out_scores(spark, tables_dir, "gbt")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest on the serving features; probabilities of the held-out rows."""
    return _held_out_scores(spark, tables_dir, "rf")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload the boosted trees; both score every held-out row.

    Columns: row_id, banned, probability (fitted model), reloaded_probability, same.
    """
    model, test, path = fit_serving_model(spark, tables_dir, "gbt")
    reloaded = load_model(path)
    a = banned_probability(model, test, SERVING_FEATURES, "probability")
    b = banned_probability(reloaded, test, SERVING_FEATURES, "reloaded_probability")
    both = a.select("row_id", "banned", "probability").join(
        b.select("row_id", "reloaded_probability"), "row_id")
    return both.withColumn("same", F.col("probability").eqNullSafe(F.col("reloaded_probability")))


def score_history(history: DataFrame, models: Mapping[str, PipelineModel],
                  features: Sequence[str] = SERVING_FEATURES) -> DataFrame:
    """Adds ``probability_<name>`` for each model to the history rows."""
    out = history
    for name, model in models.items():
        out = banned_probability(model, out, features, f"probability_{name}")
    return out


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where this session keeps the serving models fitted on one tables folder."""
    return f"{work_root(spark)}/serving-models/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def serving_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                   kinds: Sequence[str] = ("gbt", "rf")) -> dict[str, PipelineModel]:
    """The two serving classifiers ('gbt', 'rf'), loaded from ``model_dir`` when saved
    there before, else fitted on the population and saved there. Without ``model_dir``
    the session's own folder for ``tables_dir`` is used, so each session fits once."""
    model_dir = (model_dir or default_model_dir(spark, tables_dir)).rstrip("/")
    out = {}
    for kind in kinds:
        path = f"{model_dir}/{kind}"
        if not path_exists(spark, path):
            model, _, _ = fit_serving_model(spark, tables_dir, kind)
            save_model(model, path)
        out[kind] = load_model(path)
    return out


def score_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recent eligible match scored with both saved serving models."""
    from matchguard.operators.history import player_match_history

    models = serving_models(spark, tables_dir)
    history = player_match_history(read_table(spark, tables_dir, "player_lookups"),
                                   read_table(spark, tables_dir, "match_docs"))
    scored = score_history(history, models)
    return scored.select("playerId", "match_id", "probability_gbt", "probability_rf")


def model_scorer(models: Mapping[str, PipelineModel], features: Sequence[str] = SERVING_FEATURES):
    """A scorer for streaming jobs: adds ``probability_<name>`` for each saved model."""
    def score(df: DataFrame) -> DataFrame:
        return score_history(df, models, features)
    return score


def score_arrivals_with_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Participants of arriving match files scored by the saved serving models on
    arrival (no retraining), with risk tiers; returns the appended rows."""
    from matchguard.streaming import scoring

    models = serving_models(spark, tables_dir, model_dir)
    root = scratch_path(spark, "model-arrivals")
    scores = {"gbt": "probability_gbt", "rf": "probability_rf"}
    scoring.score_on_arrival(spark, tables_dir, model_scorer(models), scores, f"{root}/scored", f"{root}/ckpt")
    return scoring.scored_rows(spark, f"{root}/scored")


def isolation_forest_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How unusual every complete population row is, by a forest that needs no ban labels.

    The forest is saved to ``model_path`` (by default a new folder of this session), from
    where ``isolation.load_forest`` takes it to score players' matches.
    """
    rows = training.drop_incomplete(read_table(spark, tables_dir, "population"), SERVING_FEATURES).select("row_id", *SERVING_FEATURES)
    path = isolation.save_forest(isolation.fit_isolation_forest(rows, SERVING_FEATURES, "row_id"),
                                 model_path or scratch_path(spark, "model-isolation"))
    return rows.select("row_id", isolation.isolation_score(isolation.load_forest(spark, path), SERVING_FEATURES).alias("score"))
