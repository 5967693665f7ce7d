"""Leaderboard snapshots: listed players, their profiles and the banned share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.operators.profiles import is_banned, latest_items, profile_items


def leaderboard_players(boards: DataFrame) -> DataFrame:
    """Player items of every snapshot in order, repeats kept; ``pos`` counts all item types."""
    return (
        boards.select("board_id", F.posexplode("included").alias("pos", "item"))
        .where(F.col("item.type") == F.lit("player"))
        .select(
            "board_id", "pos", F.col("item.id").alias("player_id"),
            F.col("item.attributes.rank").alias("rank"),
        )
    )


def latest_snapshot(boards: DataFrame, platform: str, game_mode: str) -> DataFrame:
    """The latest non-failed snapshot (fetched_at, then board_id) of one leaderboard."""
    return (
        boards.where(
            (F.col("platform") == platform) & (F.col("game_mode") == game_mode)
            & F.col("included").isNotNull()
        )
        .orderBy(F.col("fetched_at").desc(), F.col("board_id").desc())
        .limit(1)
    )


def leaderboard_profiles(boards: DataFrame, lookups: DataFrame) -> DataFrame:
    """Latest profile on the snapshot's platform of each distinct listed player."""
    listed = (
        leaderboard_players(boards).where(F.col("player_id").isNotNull())
        .join(boards.select("board_id", "platform"), "board_id")
        .select("board_id", "platform", "player_id").distinct()
    )
    latest = latest_items(profile_items(lookups)).select(
        "platform", F.col("playerId").alias("player_id"), "name", "banType",
        is_banned().alias("is_banned"),
    )
    return listed.join(latest, ["platform", "player_id"], "inner").select(
        "board_id", "player_id", "name", "banType", "is_banned"
    )


def leaderboard_ban_share(boards: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per snapshot: distinct listed players, how many have a profile, how many are banned.

    One pass: the snapshot's player items are exploded once (an empty list keeps its
    snapshot as a row without a player), left-joined to the latest profiles and counted.
    """
    snap = ["board_id", "platform", "game_mode", "fetched_at"]
    listed = (
        boards.where(F.col("included").isNotNull())
        .select(*snap, F.explode_outer("included").alias("item"))
        .select(*snap, F.when(F.col("item.type") == F.lit("player"), F.col("item.id")).alias("player_id"))
        .distinct()
    )
    latest = latest_items(profile_items(lookups)).select(
        "platform", F.col("playerId").alias("player_id"), is_banned().alias("is_banned"),
        F.lit(True).alias("_profiled"))
    counted = listed.join(latest, ["platform", "player_id"], "left").groupBy(*snap).agg(
        F.count("player_id").alias("players"), F.count("_profiled").alias("profiled"),
        F.count_if(F.coalesce(F.col("is_banned"), F.lit(False))).alias("banned"))
    return counted.select(
        *snap, F.col("players").cast("bigint"), F.col("profiled").cast("bigint"), F.col("banned").cast("bigint"),
        F.try_divide(F.col("banned").cast("double"), F.col("profiled").cast("double")).alias("share"))
