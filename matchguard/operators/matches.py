"""Stored match documents: match ids, participants, provenance and pending matches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import (
    DOUBLE_FEATURES, MIN_DAMAGE, MIN_SURVIVAL_SECONDS, MODEL_GAME_MODES, STAT_FEATURES,
)
from matchguard.functions.columns import nan_to_null
from matchguard.operators.profiles import is_banned, latest_items, profile_items

PARTICIPANT = "participant"


def stored_match_id() -> Column:
    """A stored document's match id: ``data.id``, else the file name without ``.json``."""
    return F.coalesce(F.col("data.id"), F.regexp_replace("file_name", r"\.json$", ""))


def stored_match_ids(docs: DataFrame) -> DataFrame:
    """Distinct match ids held by the store."""
    return docs.select(stored_match_id().alias("match_id")).distinct()


def participant_items(included: Column) -> Column:
    """Stats of the items of an ``included`` array whose type is exactly 'participant'
    and that carry stats with a player id, in item order."""
    return F.transform(
        F.filter(
            included,
            lambda x: (x["type"] == F.lit(PARTICIPANT))
            & x["attributes"]["stats"].isNotNull()
            & x["attributes"]["stats"]["playerId"].isNotNull(),
        ),
        lambda x: x["attributes"]["stats"],
    )


def first_per_player(stats: Column) -> Column:
    """Drops a player's later repeats from a stats array; the work stays inside the row."""
    ids = stats["playerId"]
    return F.filter(stats, lambda s, i: F.array_position(ids, s["playerId"]) == i + 1)


def participant_stats(included: Column) -> Column:
    """Participant stats of an ``included`` array, each player once (first in item order)."""
    return first_per_player(participant_items(included))


def first_documents(stored: DataFrame) -> DataFrame:
    """The first stored document of each match, without its ``landed_at`` and ``doc_id``.

    First means earliest ``landed_at``, then lowest ``doc_id``. The ranking shuffles on
    the match id only, and matches are small and evenly spread, so no key is hot.
    """
    w = Window.partitionBy("match_id").orderBy(F.col("landed_at").asc(), F.col("doc_id").asc())
    return (stored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .drop("_rank", "landed_at", "doc_id"))


def match_participants(
    docs: DataFrame,
    features: Sequence[str] = STAT_FEATURES,
    modes: Sequence[str] | None = None,
    eligible: Callable[[Column], Column] | None = None,
    also: Mapping[str, str] | None = None,
) -> DataFrame:
    """One stats row per player per stored match, read from the match's first document.

    Columns: match_id, gameMode, playerId and the chosen stats; NaN reads as null. Only
    matches of ``modes`` and stats that pass ``eligible`` give rows, if these are set.
    Both apply inside the document, so what they drop is not shuffled; a document left
    without participants still counts as its match's first. ``also`` names further columns
    and the fields of the document they come from.
    """
    also = dict(also or {})
    mode, items = F.col("data.attributes.gameMode"), participant_items(F.col("included"))
    if modes is not None:
        items = F.when(mode.isin(list(modes)), items)
    parts = first_per_player(F.col("items"))
    if eligible is not None:
        parts = F.filter(parts, eligible)
    parts = F.transform(parts, lambda s: F.struct(*[s[c].alias(c) for c in ("playerId", *features)]))
    stored = (docs.select(stored_match_id().alias("match_id"), "landed_at", "doc_id", mode.alias("gameMode"),
                          items.alias("items"), *[F.col(path).alias(name) for name, path in also.items()])
              .withColumn("items", parts))
    return first_documents(stored).select("match_id", "gameMode", *also, F.inline("items")).select(
        "match_id", "gameMode", "playerId", *also,
        *[nan_to_null(f).alias(f) if f in DOUBLE_FEATURES else F.col(f) for f in features],
    )


def game_mode_filter(df: DataFrame, modes: Sequence[str] = MODEL_GAME_MODES) -> DataFrame:
    """Rows whose game mode is one of ``modes``, compared exactly."""
    return df.where(F.col("gameMode").isin(list(modes)))


def is_active(damage: Column, survival: Column, min_damage: float = MIN_DAMAGE,
              min_survival: int = MIN_SURVIVAL_SECONDS) -> Column:
    """Damage above ``min_damage`` and survival of at least ``min_survival`` seconds.

    Null or NaN fails its test (Spark orders NaN above every number, so it is excluded
    explicitly).
    """
    return ((damage > F.lit(float(min_damage))) & ~F.isnan(damage)
            & (survival >= F.lit(int(min_survival))))


def activity_filter(
    df: DataFrame, min_damage: float = MIN_DAMAGE, min_survival: int = MIN_SURVIVAL_SECONDS
) -> DataFrame:
    """Rows of active players, see ``is_active``."""
    return df.where(is_active(F.col("damageDealt"), F.col("timeSurvived"), min_damage, min_survival))


def eligible_participants(docs: DataFrame, features: Sequence[str] = STAT_FEATURES,
                          also: Mapping[str, str] | None = None) -> DataFrame:
    """``match_participants`` of the models' game modes that show real activity."""
    return match_participants(docs, features, MODEL_GAME_MODES,
                              lambda s: is_active(s["damageDealt"], s["timeSurvived"]), also)


def tag_provenance(docs: DataFrame) -> DataFrame:
    """Provenance tag of each match's first stored document, and how many documents it has."""
    first = F.min(F.struct("landed_at", "doc_id", "pipeline_settings")).alias("first")
    return (
        docs.select(stored_match_id().alias("match_id"), "landed_at", "doc_id", "pipeline_settings")
        .groupBy("match_id")
        .agg(first, F.count("*").alias("doc_count"))
        .select(
            "match_id",
            F.col("first.pipeline_settings.platform").alias("platform"),
            F.col("first.pipeline_settings.game_mode").alias("game_mode"),
            F.col("first.pipeline_settings.user_type").alias("user_type"),
            "doc_count",
        )
    )


def listed_match_ids(lookups: DataFrame) -> DataFrame:
    """Distinct non-null match ids listed by any item of any successful lookup."""
    return (
        profile_items(lookups)
        .select(F.explode("matches").alias("m"))
        .select(F.col("m.id").alias("match_id"))
        .where(F.col("match_id").isNotNull())
        .distinct()
    )


def pending_matches(lookups: DataFrame, docs: DataFrame) -> DataFrame:
    """Listed matches the store does not hold yet (an anti-join on the match id)."""
    return listed_match_ids(lookups).join(stored_match_ids(docs), "match_id", "left_anti")


def distinct_match_ids(lookups: DataFrame, platform: str = "kakao", cohort: str = "normal") -> DataFrame:
    """Distinct matches listed by one cohort's players on one platform.

    Cohort and match list come from the same latest item, so one aggregation on
    (platform, player) feeds both and no join is needed.
    """
    latest = latest_items(profile_items(lookups).where(F.col("platform") == platform))
    want_banned = cohort == "abnormal"
    members = latest.where(is_banned() == F.lit(want_banned))
    return (
        members.select("playerId", F.explode("matches").alias("m"))
        .select("playerId", F.col("m.id").alias("match_id"))
        .where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.countDistinct("playerId").alias("n_players"))
    )
