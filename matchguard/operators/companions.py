"""Who plays with whom: players who keep playing together, and matches with a banned player.

Both take participants (match_id, playerId, each player once a match) and ``banned``, the
distinct ids of banned players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.operators.groups import connected_groups

#: Matches that two players share at least to count as companions.
SHARED_MATCHES = 2


def companion_links(participants: DataFrame, least: int = SHARED_MATCHES) -> DataFrame:
    """Pairs of players (a, b) who share ``least`` matches or more and at least half of each one's.

    Pairs form inside single matches, whose size the game limits. A player with more than
    twice the other's matches can't share half of them, so very active players, who meet
    nearly everyone, form few pairs.
    """
    often = participants.groupBy("playerId").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    together = (participants.select("match_id", "playerId").join(often, "playerId")
                .groupBy("match_id").agg(F.array_sort(F.collect_list(F.struct("playerId", "n"))).alias("players")))
    players = F.col("players")

    def partners(player, place):
        later = F.filter(players, lambda other, i: (i > place) & (other["n"] <= 2 * player["n"])
                         & (player["n"] <= 2 * other["n"]))
        return F.transform(later, lambda other: F.struct(
            player["playerId"].alias("a"), other["playerId"].alias("b"), F.greatest(player["n"], other["n"]).alias("most")))

    pairs = together.select(F.inline(F.flatten(F.transform(players, partners))))
    return (pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("most").alias("most"))
            .where((F.col("shared") >= least) & (2 * F.col("shared") >= F.col("most"))).select("a", "b"))


def player_groups(participants: DataFrame, banned: DataFrame) -> DataFrame:
    """Players joined by companion links, directly or through others, with the banned ones among them.

    Columns: playerId, group_id (the group's lowest playerId), group_size, group_banned.
    """
    groups = connected_groups(companion_links(participants)).withColumnRenamed("member", "playerId")
    marked = groups.join(banned.select("playerId", F.lit(1).alias("is_banned")), "playerId", "left")
    sizes = marked.groupBy("group_id").agg(F.count("*").alias("group_size"), F.count("is_banned").alias("group_banned"))
    return groups.join(sizes, "group_id").select("playerId", "group_id", "group_size", "group_banned")


def banned_player_exposure(participants: DataFrame, banned: DataFrame) -> DataFrame:
    """Per ``month`` and ``gameMode`` of the participants: how many matches had a banned player,
    and how many of the other players met one.

    Matches and players are counted in one pass over distinct ids, so months and modes with
    very many rows are spread over all tasks. ``exposed_share`` is null without other players.
    """
    marked = participants.select("month", "gameMode", "match_id", "playerId").join(
        banned.select("playerId", F.lit(True).alias("is_banned")), "playerId", "left")
    spoiled = (marked.groupBy("month", "gameMode", "match_id")
               .agg(F.count("is_banned").cast("boolean").alias("spoiled"),
                    F.collect_list(F.when(F.col("is_banned").isNull(), F.col("playerId"))).alias("others")))
    players = spoiled.select("month", "gameMode", "spoiled", F.explode("others").alias("playerId")).groupBy(
        "month", "gameMode", "playerId").agg(F.max("spoiled").alias("exposed"))
    counted = (spoiled.select("month", "gameMode", F.lit(True).alias("is_match"), "spoiled")
               .union(players.select("month", "gameMode", F.lit(False), "exposed"))
               .groupBy("month", "gameMode").agg(
                   F.count_if("is_match").alias("matches"), F.count_if(F.col("is_match") & F.col("spoiled")).alias("spoiled_matches"),
                   F.count_if(~F.col("is_match")).alias("players"),
                   F.count_if(~F.col("is_match") & F.col("spoiled")).alias("exposed_players")))
    return counted.withColumn("exposed_share", F.try_divide(F.col("exposed_players").cast("double"), "players"))
