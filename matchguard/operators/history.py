"""Each player's recent eligible match history: the analyzer's core fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchguard.config import (
    MIN_DAMAGE, MIN_SURVIVAL_SECONDS, MODEL_GAME_MODES, RECENT_MATCHES, SERVING_FEATURES,
)
from matchguard.operators.matches import is_active, match_participants
from matchguard.operators.profiles import recent_distinct_matches

HISTORY_COLUMNS = ["playerId", "match_id", "match_pos", "gameMode", *SERVING_FEATURES]


def recent_history(lookups: DataFrame, participants: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """The rows of ``participants`` among each player's ``n`` most recent listed matches."""
    recent = recent_distinct_matches(lookups, n)
    return recent.join(participants, ["match_id", "playerId"], "inner").select(*HISTORY_COLUMNS)


def player_match_history(
    lookups: DataFrame,
    docs: DataFrame,
    n: int = RECENT_MATCHES,
    modes: Sequence[str] = MODEL_GAME_MODES,
    min_damage: float = MIN_DAMAGE,
    min_survival: int = MIN_SURVIVAL_SECONDS,
) -> DataFrame:
    """Every profiled player's recent eligible rows.

    The latest match list is capped at ``n`` entries before any filter, then joined to
    the stored participants, which mode and activity filter inside their documents,
    before any shuffle. Each player contributes at most ``n`` rows, so the join has no
    hot key even for the most active account.
    """
    parts = match_participants(docs, SERVING_FEATURES, modes, lambda s: is_active(
        s["damageDealt"], s["timeSurvived"], min_damage, min_survival))
    return recent_history(lookups, parts, n)
