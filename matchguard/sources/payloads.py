"""Raw match payloads (API response bodies) to typed rows, with a status per file.

The status depends on completeness and the top-level shape alone. The typed parse is
permissive: it keeps NaN tokens, non-ASCII text and every field that has its expected type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchguard.schemas import MATCH_PAYLOAD, PAYLOAD_SHAPE

STATUSES = ("ok", "empty", "malformed", "error_payload", "missing_key")
_STRICT = {"allowSingleQuotes": "false"}
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", **_STRICT}


def file_match_id(path: str = "path"):
    """The last path segment without ``.json``."""
    return F.regexp_replace(F.regexp_extract(F.col(path), r"([^/]*)$", 1), r"\.json$", "")


def is_one_json_value(body: str = "body") -> Column:
    """Whether a text is one complete JSON value and nothing else.

    The JSON reader stops after the first value, so the text is read once as an array's
    only element and once as an object's member: whatever could end one of them early is
    an error in the other.
    """
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value string, _corrupt_record string", _OPTIONS)
    return F.coalesce((F.size(alone) == 1) & member["_corrupt_record"].isNull(), F.lit(False))


def parse_match_payloads(files: DataFrame) -> DataFrame:
    """Adds ``status`` and the typed ``payload`` to each match file row.

    status, first rule that applies: 'empty' (null or only white space), 'malformed'
    (not one complete JSON value), 'error_payload' (an object with a member 'errors' and
    none called 'data'), 'missing_key' (not an object with an object 'data' and an array
    'included'), else 'ok'. A field of an unexpected type is null in the typed payload
    and changes no status. Also adds match_id, gameMode, created_at and
    participant_count, null unless ok.
    """
    body = F.col("body")
    blank = body.isNull() | body.rlike(r"^\s*$")
    shape = F.from_json(body, PAYLOAD_SHAPE, _OPTIONS)
    members = F.map_keys(F.from_json(body, "map<string,string>", _STRICT))
    shaped = files.withColumns({"payload": F.from_json(body, MATCH_PAYLOAD, _OPTIONS), "_shape": shape})
    usable = (F.col("_shape._corrupt_record").isNull() & F.col("_shape.data").isNotNull()
              & F.col("_shape.included").isNotNull())
    status = (
        F.when(blank, F.lit("empty"))
        .when(~is_one_json_value(), F.lit("malformed"))
        .when(usable, F.lit("ok"))
        .when(F.array_contains(members, "errors") & ~F.array_contains(members, "data"), F.lit("error_payload"))
        .otherwise(F.lit("missing_key"))
    )
    with_status = shaped.withColumn("status", status).drop("_shape")
    ok = F.col("status") == "ok"
    return with_status.withColumns({
        "match_id": F.when(ok, F.coalesce(F.col("payload.data.id"), file_match_id())),
        "gameMode": F.when(ok, F.col("payload.data.attributes.gameMode")),
        "created_at": F.when(ok, F.col("payload.data.attributes.createdAt")),
        "participant_count": F.when(ok, F.size(F.filter(
            F.col("payload.included"), lambda x: x["type"] == F.lit("participant"))).cast("bigint")),
    })


def earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """The rows of each match's earliest arrival (arrived_at, then file_id)."""
    arrival = F.struct("arrived_at", "file_id")
    first = F.min(arrival).over(Window.partitionBy("match_id"))
    return arrivals.withColumn("_first", first).where(F.col("_first") == arrival).drop("_first")


def payload_status(files: DataFrame) -> DataFrame:
    """One classified row per file: file_id, status, match_id, gameMode, created_at,
    participant_count."""
    return parse_match_payloads(files).select(
        "file_id", "status", "match_id", "gameMode", "created_at", "participant_count")


def payloads_as_documents(parsed: DataFrame) -> DataFrame:
    """Valid payloads in the match store's document layout (doc columns of match_docs)."""
    return parsed.where(F.col("status") == "ok").select(
        F.col("file_id").alias("doc_id"),
        F.concat(F.col("match_id"), F.lit(".json")).alias("file_name"),
        F.col("arrived_at").alias("landed_at"),
        F.struct(F.col("payload.data.type").alias("type"), F.col("match_id").alias("id"),
                 F.col("payload.data.attributes").alias("attributes")).alias("data"),
        F.col("payload.included").alias("included"),
    )
