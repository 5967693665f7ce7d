"""Player profiles from the player lookup responses.

A lookup returns a list of player items, each with a ban status and the player's match
list (newest first). Profiles are looked up many times, so most operators first keep a
player's *latest* item. That choice is a grouped ``max`` over an ordering struct: a hash
aggregate with map-side partial aggregation, so a player looked up millions of times
(one grinding account holds a large share of lookups) never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.config import INNOCENT, RECENT_MATCHES
from matchguard.functions.columns import normalize_name

OK = 200


def profile_items(lookups: DataFrame) -> DataFrame:
    """One row per item of every successful lookup, with its 0-based position.

    Columns: request_id, platform, requested_at, pos, playerId, name, banType, matches.
    A null ``data`` gives no rows; a null item gives a row of nulls.
    """
    return (
        lookups.where(F.col("status") == OK)
        .select("request_id", "platform", "requested_at", F.posexplode("data").alias("pos", "item"))
        .select(
            "request_id", "platform", "requested_at", "pos",
            F.col("item.id").alias("playerId"),
            F.col("item.attributes.name").alias("name"),
            F.col("item.attributes.banType").alias("banType"),
            F.col("item.relationships.matches.data").alias("matches"),
        )
    )


def is_banned(ban_type: str = "banType"):
    """Banned unless the ban type is missing or exactly the innocent value."""
    c = F.col(ban_type)
    return F.coalesce(c != F.lit(INNOCENT), F.lit(False))


def ban_status(lookups: DataFrame) -> DataFrame:
    """Ban decision for every returned profile item."""
    return profile_items(lookups).select(
        "request_id", "pos", "playerId", "banType", is_banned().alias("is_banned")
    )


def latest_items(items: DataFrame, keys: Sequence[str] = ("platform", "playerId")) -> DataFrame:
    """Each key's latest item: latest requested_at, then highest request_id, then first pos."""
    keys = list(keys)
    payload = [c for c in items.columns if c not in keys]
    order = F.struct(
        F.col("requested_at").alias("o1"), F.col("request_id").alias("o2"),
        (-F.col("pos")).alias("o3"),
        *[F.col(c) for c in payload],
    )
    return (
        items.where(F.col("playerId").isNotNull())
        .groupBy(*keys)
        .agg(F.max(order).alias("latest"))
        .select(*keys, *[F.col(f"latest.{c}").alias(c) for c in payload])
    )


def cohort_filter(lookups: DataFrame) -> DataFrame:
    """Cohort of every profiled (platform, player) by its latest ban status."""
    latest = latest_items(profile_items(lookups))
    return latest.select(
        "platform", "playerId", F.col("requested_at").alias("as_of"),
        F.when(is_banned(), F.lit("abnormal")).otherwise(F.lit("normal")).alias("cohort"),
    )


def player_bans(lookups: DataFrame) -> DataFrame:
    """(playerId, banned 0 or 1) by each player's latest successful lookup on any platform."""
    items = profile_items(lookups).select("playerId", "requested_at", "request_id", "pos", "banType")
    return latest_items(items, ["playerId"]).select("playerId", is_banned().cast("int").alias("banned"))


def player_match_edges(latest: DataFrame, keys: Sequence[str] = ("platform", "playerId")) -> DataFrame:
    """Ordered player-match links of each latest item; null ids keep their position number."""
    return (
        latest.select(*keys, F.posexplode("matches").alias("match_pos", "m"))
        .where(F.col("m.id").isNotNull())
        .select(*keys, "match_pos", F.col("m.id").alias("match_id"))
    )


def recent_matches(lookups: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """The first ``n`` entries of each player's latest match list, in list order.

    The cap is applied before any mode or activity filter and no timestamp is read;
    repeated ids are kept.
    """
    latest = latest_items(profile_items(lookups), keys=["playerId"])
    return latest.select(
        "playerId", F.posexplode(F.slice("matches", 1, n)).alias("match_pos", "m")
    ).select("playerId", "match_pos", F.col("m.id").alias("match_id"))


def recent_distinct_matches(lookups: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """Like ``recent_matches`` but each id once, at its lowest position, and no null ids.

    The de-duplication happens inside each (at most ``n`` long) list, so it needs no
    shuffle.
    """
    latest = latest_items(profile_items(lookups), keys=["playerId"])
    capped = F.slice("matches", 1, n)
    ids = F.transform(capped, lambda m: m["id"])
    entries = F.transform(capped, lambda m, i: F.struct(i.alias("match_pos"), m["id"].alias("match_id")))
    kept = F.filter(
        entries,
        lambda e: e["match_id"].isNotNull()
        & (F.array_position(ids, e["match_id"]) == e["match_pos"] + 1),
    )
    return latest.select("playerId", F.inline(kept))


def resolve_players(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Map each typed (platform, name) to the lowest matching account id.

    Names compare after Unicode NFC normalisation and trimming of surrounding white
    space on both sides; case and inner spaces count. Only distinct names go through the
    (Python) normaliser: a player looked up or asked for many times is normalised once.
    Candidates are reduced to one id per (platform, name) before the join, so the join's
    build side is one row per key even when many requests ask for the same account.
    """
    candidates = (
        profile_items(lookups)
        .where(F.col("playerId").isNotNull() & F.col("name").isNotNull())
        .select("platform", "name", "playerId").distinct()
        .select("platform", normalize_name(F.col("name")).alias("norm_name"), "playerId")
        .groupBy("platform", "norm_name")
        .agg(F.min("playerId").alias("playerId"))
    )
    typed_names = (
        requests.where(F.col("player_name").isNotNull()).select("platform", "player_name").distinct()
        .select("platform", "player_name", normalize_name(F.col("player_name")).alias("norm_name"))
    )
    typed = requests.select("request_id", "platform", "player_name").join(
        typed_names, ["platform", "player_name"], "inner")
    return typed.join(candidates, ["platform", "norm_name"], "inner").select("request_id", "playerId")


def ban_transitions(lookups: DataFrame) -> DataFrame:
    """Players who appear banned in some successful lookup, with when that first happened.

    Per (platform, player): lookups (items returned), first_seen, first_banned_at, the
    ban type then, and last_innocent_at, the latest innocent lookup before the first
    banned one (null if the player was banned from the first lookup on). The second pass
    only touches the items of banned players, joined to one row per banned player.
    """
    items = profile_items(lookups).where(F.col("playerId").isNotNull()).withColumn("_banned", is_banned())
    keys = ["platform", "playerId"]
    per_player = items.groupBy(*keys).agg(
        F.count("*").alias("lookups"), F.min("requested_at").alias("first_seen"),
        F.min(F.when(F.col("_banned"), F.struct("requested_at", "request_id", "pos", "banType"))).alias("_first"))
    banned = per_player.where(F.col("_first").isNotNull()).select(
        *keys, "lookups", "first_seen", F.col("_first.requested_at").alias("first_banned_at"),
        F.col("_first.banType").alias("ban_type"))
    before = (items.where(~F.col("_banned")).join(banned.select(*keys, "first_banned_at"), keys)
              .where(F.col("requested_at") < F.col("first_banned_at"))
              .groupBy(*keys).agg(F.max("requested_at").alias("last_innocent_at")))
    return banned.join(before, keys, "left").select(
        *keys, "lookups", "first_seen", "last_innocent_at", "first_banned_at", "ban_type")
