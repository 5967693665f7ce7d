"""The corpus pipeline: raw documents become packed training sequences.

Each stage gets what the one before it kept, written as Parquet and read again, so a stage
that is lost or changed can start from the last written table. The first four return
documents with their columns as they came; the last returns packed pieces with token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchguard.llm import mixing, near_duplicates, ngram_classifier, packing, rule_forest
from matchguard.llm.jobs import read
from matchguard.session import release_finished, scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labelled documents."""
    weights = ngram_classifier.fit_quality_weights(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return ngram_classifier.keep_well_written(docs, weights)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the forest over their statistics.

    The forest is calibrated on the labelled documents of the whole corpus, since few bad
    ones reach this stage.
    """
    forest = rule_forest.fit_rule_forest(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return rule_forest.keep_good_documents(docs, forest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until sources have their target shares."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return packing.pack_best_fit(packing.token_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; intermediate tables go to the session's shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        release_finished(spark)
    return docs
