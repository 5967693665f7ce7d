"""Monitoring and investigation jobs over the stored matches: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import SERVING_FEATURES
from matchguard.operators import companions, monitoring
from matchguard.operators.matches import activity_filter, eligible_participants, game_mode_filter, match_participants
from matchguard.operators.profiles import player_bans
from matchguard.sources.tables import read_table

CREATED = {"createdAt": "data.attributes.createdAt"}


def performance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each player the match from which damage changed most: a cheat switched on, or
    another person at the account."""
    rows = eligible_participants(read_table(spark, tables_dir, "match_docs"), ["damageDealt"], CREATED)
    return monitoring.performance_breaks(rows.where("createdAt is not null"))


def serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and feature, how far the matches that are scored lie from the population
    that the models learned from."""
    served = eligible_participants(read_table(spark, tables_dir, "match_docs"), SERVING_FEATURES, CREATED)
    served = served.where("createdAt is not null").withColumn("month", F.date_format("createdAt", "yyyy-MM"))
    population = activity_filter(game_mode_filter(read_table(spark, tables_dir, "population")))
    return monitoring.serving_drift(served, population)


def _banned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_bans(read_table(spark, tables_dir, "player_lookups")).where("banned = 1").select("playerId")


def player_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of players who keep playing together, with the banned ones among them: where
    to look for accomplices."""
    return companions.player_groups(match_participants(read_table(spark, tables_dir, "match_docs"), []),
                                    _banned(spark, tables_dir))


def banned_player_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and game mode, how many matches had a banned player and how many others met one."""
    parts = match_participants(read_table(spark, tables_dir, "match_docs"), [], also=CREATED).where("createdAt is not null")
    return companions.banned_player_exposure(parts.withColumn("month", F.date_format("createdAt", "yyyy-MM")),
                                             _banned(spark, tables_dir))
