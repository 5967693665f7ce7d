"""Population jobs: how banned players differ from normal ones, and population cleaning.

These read the labeled population table (one row per player per match) and describe the
two classes: means, Welch t-tests, z-scores of banned players, the survival-versus-kills
density, pairwise correlations and per-class distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchguard.config import SERVING_FEATURES, TRAINING_FEATURES
from matchguard.operators import cohorts, training
from matchguard.sources.tables import read_table


def _population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "population")


def cohort_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class feature means and win rate."""
    return cohorts.cohort_means(_population(spark, tables_dir))


def cohort_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t-test of banned against normal rows for every feature."""
    return cohorts.cohort_ttest(_population(spark, tables_dir))


def cohort_ttest_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student's pooled-variance t-test of banned against normal rows for every feature."""
    return cohorts.cohort_ttest(_population(spark, tables_dir), variant="pooled")


def banned_player_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned players' feature means as z-scores against normal rows."""
    return cohorts.banned_player_zscores(_population(spark, tables_dir))


def survival_kills_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts by class, survival minute and kills."""
    return cohorts.survival_kills_density(_population(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features and the label."""
    return cohorts.feature_correlations(_population(spark, tables_dir))


def feature_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles and histogram per class and feature."""
    return cohorts.feature_distributions(_population(spark, tables_dir))


def outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population rows inside their class's interquartile fences on kills, damage, headshots."""
    return cohorts.outlier_filter(_population(spark, tables_dir))


def reciprocal_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reciprocal kill and win ranks of every population row."""
    return training.reciprocal_ranks(_population(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population rows with every serving feature present."""
    return training.drop_incomplete(_population(spark, tables_dir), SERVING_FEATURES).select("row_id")


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete population rows as ordered training-feature arrays and the label."""
    return training.select_features(_population(spark, tables_dir), TRAINING_FEATURES)
