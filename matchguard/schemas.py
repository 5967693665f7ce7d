"""Explicit schemas for every input table and payload, so no read infers types.

Only fields that some job uses are declared; Parquet and JSON readers prune the rest.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from matchguard.config import DOUBLE_FEATURES, STAT_FEATURES


def _stat_field(name: str) -> StructField:
    return StructField(name, DoubleType() if name in DOUBLE_FEATURES else LongType())


STAT_FIELDS = [_stat_field(f) for f in STAT_FEATURES]

# Participant stats as stored in match documents (camelCase names of the game API).
STATS = StructType(
    [StructField("name", StringType()), StructField("playerId", StringType())]
    + STAT_FIELDS
    + [StructField("deathType", StringType())]
)

MATCH_ATTRIBUTES = StructType([
    StructField("gameMode", StringType()),
    StructField("mapName", StringType()),
    StructField("duration", LongType()),
    StructField("createdAt", TimestampType()),
    StructField("shardId", StringType()),
    StructField("isCustomMatch", BooleanType()),
])

MATCH_DATA = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("attributes", MATCH_ATTRIBUTES),
])

INCLUDED_ITEM = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("attributes", StructType([
        StructField("actor", StringType()),
        StructField("shardId", StringType()),
        StructField("stats", STATS),
    ])),
])

PIPELINE_SETTINGS = StructType([
    StructField("platform", StringType()),
    StructField("game_mode", StringType()),
    StructField("user_type", StringType()),
])

MATCH_DOCS = StructType([
    StructField("doc_id", LongType()),
    StructField("file_name", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("data", MATCH_DATA),
    StructField("included", ArrayType(INCLUDED_ITEM)),
    StructField("pipeline_settings", PIPELINE_SETTINGS),
])

MATCH_FILES = StructType([
    StructField("file_id", LongType()),
    StructField("path", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("body", StringType()),
])

# A match payload body as the API returns it. ``errors`` is read as raw JSON text so that
# an error body of any shape parses; ``_corrupt_record`` catches text that is not JSON
# or does not fit the declared types.
MATCH_PAYLOAD = StructType([
    StructField("data", MATCH_DATA),
    StructField("included", ArrayType(INCLUDED_ITEM)),
    StructField("errors", StringType()),
    StructField("_corrupt_record", StringType()),
])

# Shape-only view of a payload: an object and an array, whatever their members are.
PAYLOAD_SHAPE = StructType([
    StructField("data", StructType([StructField("type", StringType())])),
    StructField("included", ArrayType(StringType())),
    StructField("_corrupt_record", StringType()),
])

MATCH_REF = StructType([StructField("type", StringType()), StructField("id", StringType())])

PLAYER_ITEM = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("attributes", StructType([
        StructField("name", StringType()),
        StructField("banType", StringType()),
        StructField("shardId", StringType()),
        StructField("titleId", StringType()),
    ])),
    StructField("relationships", StructType([
        StructField("matches", StructType([
            StructField("data", ArrayType(MATCH_REF)),
        ])),
    ])),
])

PLAYER_LOOKUPS = StructType([
    StructField("request_id", LongType()),
    StructField("platform", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("kind", StringType()),
    StructField("query", StringType()),
    StructField("status", IntegerType()),
    StructField("data", ArrayType(PLAYER_ITEM)),
])

LEADERBOARD_ITEM = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("attributes", StructType([
        StructField("name", StringType()),
        StructField("rank", IntegerType()),
        StructField("stats", StructType([
            StructField("rankPoints", DoubleType()),
            StructField("games", IntegerType()),
            StructField("wins", IntegerType()),
        ])),
    ])),
])

LEADERBOARDS = StructType([
    StructField("board_id", LongType()),
    StructField("platform", StringType()),
    StructField("game_mode", StringType()),
    StructField("season_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("included", ArrayType(LEADERBOARD_ITEM)),
])

TRAINING_PARTICIPANT = StructType(
    [StructField("playerId", StringType())]
    + [_stat_field(f) for f in [
        "DBNOs", "assists", "boosts", "damageDealt", "headshotKills", "killPlace",
        "killStreaks", "kills", "longestKill", "rideDistance", "roadKills", "timeSurvived",
        "vehicleDestroys", "winPlace", "heals", "walkDistance"]]
)

TRAINING_RECORDS = StructType([
    StructField("record_id", LongType()),
    StructField("source", StringType()),
    StructField("match_id", StringType()),
    StructField("participants", ArrayType(TRAINING_PARTICIPANT)),
])

POPULATION = StructType(
    [
        StructField("row_id", LongType()),
        StructField("match_id", StringType()),
        StructField("playerId", StringType()),
        StructField("gameMode", StringType()),
    ]
    + STAT_FIELDS
    + [StructField("banned", IntegerType())]
)

ANALYSIS_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("platform", StringType()),
    StructField("player_name", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("session_id", StringType()),
])

TABLES = {
    "population": POPULATION,
    "match_docs": MATCH_DOCS,
    "match_files": MATCH_FILES,
    "player_lookups": PLAYER_LOOKUPS,
    "leaderboards": LEADERBOARDS,
    "training_records": TRAINING_RECORDS,
    "analysis_requests": ANALYSIS_REQUESTS,
}
