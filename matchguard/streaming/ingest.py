"""Incremental ingest of raw match payloads into the match store.

Each micro-batch is parsed with the payload schema; bad files go to a quarantine table
with their status, and each valid match counts from its earliest valid arrival. The store
itself is the de-duplication state, so state never grows beyond the data kept anyway, and
no watermark can drop a late match. An arrival is stored if no earlier one is; readers of
the store take the earliest, so the order in which files land does not matter. Every batch
writes to its own ``batch=<id>`` folder in overwrite mode and ignores that folder when
checking what is stored, so a batch replayed after a failure rewrites the same rows.

A batch's folder is split by buckets of match ids. A batch asks the store only about the
buckets that its own matches fall in, so small batches leave most of a large store unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from matchguard.config import SERVING_FEATURES
from matchguard.operators.history import recent_history
from matchguard.operators.matches import eligible_participants, stored_match_ids
from matchguard.schemas import MATCH_PAYLOAD
from matchguard.session import read_parquet_if_present, scratch_path
from matchguard.sources import payloads
from matchguard.sources.tables import read_table
from matchguard.streaming.sources import match_file_stream


#: Buckets of the match store.
BUCKETS = 64


def match_bucket():
    return F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS)).cast("int")


def in_buckets_of(stored: DataFrame | None, arrivals: DataFrame) -> DataFrame | None:
    """The stored rows in the buckets that ``arrivals`` fall in; other buckets are not read."""
    if stored is None:
        return None
    touched = [r[0] for r in arrivals.select(match_bucket()).distinct().collect()]
    return stored.where(F.col("bucket").isin(touched)) if touched else stored.limit(0)


def existing_batches(spark: SparkSession, path: str, exclude_batch: int) -> DataFrame | None:
    """What other batches have written to ``path``, or None."""
    found = read_parquet_if_present(spark, path)
    if found is None or "batch" not in found.columns:
        return None
    return found.where(F.col("batch") != exclude_batch)


def earliest_valid(parsed: DataFrame) -> DataFrame:
    """The earliest valid arrival (arrived_at, then file_id) of each match."""
    return payloads.earliest_arrivals(parsed.where(F.col("status") == "ok"))


def not_after_stored(arrivals: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The arrivals of matches that no stored arrival precedes."""
    if stored is None:
        return arrivals
    first = stored.groupBy("match_id").agg(F.min(F.struct("arrived_at", "file_id")).alias("_stored"))
    return (arrivals.join(first, "match_id", "left")
            .where(F.col("_stored").isNull() | (F.struct("arrived_at", "file_id") < F.col("_stored"))).drop("_stored"))


def ingest_batch(batch: DataFrame, batch_id: int, docs: DataFrame, store: str, quarantine: str) -> None:
    """Quarantine the batch's bad files and append its new matches to the store."""
    spark = batch.sparkSession
    parsed = payloads.parse_match_payloads(batch).persist()
    (parsed.where(F.col("status") != "ok").select("file_id", "path", "arrived_at", "status")
     .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
    unknown = earliest_valid(parsed).join(stored_match_ids(docs), "match_id", "left_anti")
    fresh = not_after_stored(unknown, in_buckets_of(existing_batches(spark, store, batch_id), unknown))
    fresh.select(
        "match_id", "file_id", "arrived_at", "gameMode", "participant_count",
        F.col("payload.data").alias("data"), F.col("payload.included").alias("included"), match_bucket().alias("bucket"),
    ).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch={batch_id}")
    parsed.unpersist()


def run_ingest(spark: SparkSession, tables_dir: str, store: str, quarantine: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file that has landed and not been ingested yet, then stop."""
    docs = read_table(spark, tables_dir, "match_docs")
    stream = match_file_stream(spark, tables_dir, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: ingest_batch(df, bid, docs, store, quarantine))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """One row a match, from its earliest arrival; no rows for a store without matches."""
    schema = StructType([StructField(n, t) for n, t in (
        ("match_id", StringType()), ("file_id", LongType()), ("arrived_at", TimestampType()), ("gameMode", StringType()),
        ("participant_count", LongType()), ("data", MATCH_PAYLOAD["data"].dataType), ("included", MATCH_PAYLOAD["included"].dataType))])
    return payloads.earliest_arrivals(spark.read.schema(schema).parquet(store))


def stored_matches(spark: SparkSession, store: str) -> DataFrame:
    """Each stored match's match_id, file_id, arrived_at, gameMode and participant_count."""
    return stored_arrivals(spark, store).select("match_id", "file_id", "arrived_at", "gameMode", "participant_count")


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """The store's matches in the layout of landed match documents, from their earliest arrivals."""
    return stored_arrivals(spark, store).select(
        F.col("file_id").alias("doc_id"), F.concat("match_id", F.lit(".json")).alias("file_name"),
        F.col("arrived_at").alias("landed_at"), F.struct(
            F.col("data.type").alias("type"), F.col("match_id").alias("id"), F.col("data.attributes").alias("attributes")).alias("data"),
        "included")


def player_history_from_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every profiled player's recent eligible matches, newly ingested ones included.

    Arriving match files are ingested first; a ``store`` of earlier runs is continued, and
    holds the quarantined files and the stream's progress too. Participants then come from
    the landed documents and the store alike.
    """
    root = store or scratch_path(spark, "match-store")
    run_ingest(spark, tables_dir, f"{root}/matches", f"{root}/quarantine", f"{root}/checkpoint")
    landed = eligible_participants(read_table(spark, tables_dir, "match_docs"), SERVING_FEATURES)
    # The store has no match that had landed before, so no match comes from both.
    arrived = eligible_participants(stored_documents(spark, f"{root}/matches"), SERVING_FEATURES)
    return recent_history(read_table(spark, tables_dir, "player_lookups"), landed.unionByName(arrived))


def ingest_match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing folder into a new match store; returns the newly stored matches."""
    root = scratch_path(spark, "ingest")
    store, quarantine = f"{root}/store", f"{root}/quarantine"
    run_ingest(spark, tables_dir, store, quarantine, f"{root}/checkpoint")
    return stored_matches(spark, store)
