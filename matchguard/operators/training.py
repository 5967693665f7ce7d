"""Training rows: flatten the per-match participant arrays, label them by input, clean.

The two training inputs (normal and banned match records) carry no label inside; the
label is the input a record came from. Everything here is a narrow transformation
(generate, project, filter): no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.config import RANK_FEATURES, STAT_FEATURES, TRAINING_FEATURES
from matchguard.functions.columns import all_present, reciprocal
from matchguard.operators.profiles import is_banned, latest_items, profile_items

LABELS = {"normal": 0, "banned": 1}


def explode_participants(records: DataFrame) -> DataFrame:
    """One row per participant element with its 0-based position; null and empty
    arrays give none, a null element a row of nulls. Values are copied as they are."""
    return records.select(
        "record_id", F.posexplode("participants").alias("pos", "p"), "source"
    ).select("record_id", "pos", "source", F.col("p.playerId").alias("playerId"),
             *[F.col(f"p.{f}").alias(f) for f in STAT_FEATURES])


def label_and_union(records: DataFrame, labels: dict[str, int] = LABELS) -> DataFrame:
    """Participants of each input labeled by origin, concatenated by column name with
    all repeats kept. Columns: record_id, pos, playerId, the stats and banned."""
    parts = []
    for source, label in labels.items():
        part = explode_participants(records.where(F.col("source") == source)).drop("source")
        parts.append(part.withColumn("banned", F.lit(label).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invert_ranks(df: DataFrame, ranks: Sequence[str] = RANK_FEATURES) -> DataFrame:
    """Replace ranks by their reciprocals; a zero rank becomes null."""
    return df.withColumns({r: reciprocal(r) for r in ranks})


def prepare_training_rows(records: DataFrame, features: Sequence[str] = TRAINING_FEATURES) -> DataFrame:
    """Labeled, complete training rows with ranks inverted; rows with a missing, NaN or
    zero-rank feature are dropped, never filled in."""
    rows = label_and_union(records)
    complete = invert_ranks(rows.where(all_present(features)))
    complete = complete.where(all_present([r for r in RANK_FEATURES if r in features]))
    return complete.select("record_id", "pos", *features, "banned")


def reciprocal_ranks(pop: DataFrame, key: str = "row_id") -> DataFrame:
    """Each row's reciprocal kill and win ranks; zero or null ranks give null."""
    return pop.select(key, reciprocal("killPlace").alias("killPlace_inv"),
                      reciprocal("winPlace").alias("winPlace_inv"))


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows in which every feature is present; nothing is imputed."""
    return df.where(all_present(features))


def select_features(df: DataFrame, features: Sequence[str] = TRAINING_FEATURES,
                    key: str = "row_id", label: str = "banned") -> DataFrame:
    """Complete rows as (key, ordered feature array of doubles, label)."""
    return drop_incomplete(df, features).select(
        key, F.array(*[F.col(f).cast("double") for f in features]).alias("features"), label)


def label_participants(participants: DataFrame, lookups: DataFrame,
                       features: Sequence[str] = TRAINING_FEATURES) -> DataFrame:
    """Training rows from stored matches: each player's row with the player's own ban label.

    The label is the latest successful lookup's ban status on any platform; players without
    one have no label and no rows. Neither the cohort a match was collected for nor who else
    played in it matters. Rows that miss a feature or have a rank of 0 are dropped, ranks are
    inverted. Columns: match_id, playerId, the features, banned.
    """
    latest = latest_items(profile_items(lookups).select("playerId", "requested_at", "request_id", "pos", "banType"), ["playerId"])
    labels = latest.select("playerId", is_banned().cast("int").alias("banned"))
    complete = invert_ranks(participants.where(all_present(features)))
    complete = complete.where(all_present([r for r in RANK_FEATURES if r in features]))
    return complete.join(labels, "playerId").select("match_id", "playerId", *features, "banned")
