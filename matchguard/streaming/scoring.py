"""Scoring on arrival and running per-player risk summaries.

``score_on_arrival`` scores each newly arrived match (the scored table is its own
de-duplication state, as in ingest) with any scorer that adds probability columns, for
example a reloaded ``PipelineModel``; no retraining happens. ``summarize_scored_stream``
reads the scored table as a stream to learn which players have changed, and works out
their summaries anew from the table. Nothing is added up across triggers, so a replayed
batch or an earlier arrival that comes late leaves every summary right.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.config import MIN_DAMAGE, MIN_SURVIVAL_SECONDS, MODEL_GAME_MODES, STAT_FEATURES
from matchguard.functions.columns import nan_to_null
from matchguard.operators.matches import activity_filter, game_mode_filter, participant_stats
from matchguard.operators.risk import risk_tier
from matchguard.sources import payloads
from matchguard.streaming.ingest import earliest_valid, existing_batches, not_after_stored
from matchguard.streaming.sources import match_file_stream

Scorer = Callable[[DataFrame], DataFrame]


def arriving_participants(parsed: DataFrame) -> DataFrame:
    """Eligible participant rows of valid payloads: model game modes, real activity."""
    rows = parsed.select("match_id", "arrived_at", "file_id", "gameMode", F.inline(participant_stats(F.col("payload.included"))))
    rows = rows.select("match_id", "arrived_at", "file_id", "gameMode", "playerId",
                       *[nan_to_null(f).alias(f) if f in ("damageDealt", "longestKill", "rideDistance", "walkDistance")
                         else F.col(f) for f in STAT_FEATURES])
    return activity_filter(game_mode_filter(rows, MODEL_GAME_MODES), MIN_DAMAGE, MIN_SURVIVAL_SECONDS)


def score_batch(batch: DataFrame, batch_id: int, scorer: Scorer, scores: Mapping[str, str], out: str) -> None:
    spark = batch.sparkSession
    firsts = earliest_valid(payloads.parse_match_payloads(batch))
    firsts = not_after_stored(firsts, existing_batches(spark, out, batch_id))
    scored = scorer(arriving_participants(firsts))
    scored.select("match_id", "arrived_at", "file_id", "playerId", *scores.values(),
                  *[risk_tier(c).alias(f"tier_{m}") for m, c in scores.items()]
                  ).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def score_on_arrival(spark: SparkSession, tables_dir: str, scorer: Scorer, scores: Mapping[str, str],
                     out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score every newly landed match once and append its rows to ``out``, then stop."""
    stream = match_file_stream(spark, tables_dir, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: score_batch(df, bid, scorer, scores, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def scored_rows(spark: SparkSession, out: str) -> DataFrame:
    """Scored participants of every match, from its earliest arrival."""
    return payloads.earliest_arrivals(spark.read.parquet(out)).drop("batch", "arrived_at", "file_id")


def summary_from_sums(sums: DataFrame, models: Mapping[str, str]) -> DataFrame:
    cols = ["playerId", F.col("match_count")]
    for m in models:
        cols.append(F.try_divide(F.col(f"_sum_{m}").cast("double"), F.col(f"_n_{m}").cast("double"))
                    .alias(f"avg_score_{m}"))
    for m in models:
        cols.append(F.col(f"positive_{m}"))
    for m in models:
        cols.append(F.col(f"certain_{m}"))
    return sums.select(*cols)


def running_sums(rows: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Per-player mergeable sums of the scored rows (works on a batch or a stream)."""
    aggs = [F.count("*").alias("match_count")]
    for m, c in models.items():
        aggs += [F.sum(F.col(c).cast("decimal(30,12)")).alias(f"_sum_{m}"), F.count(c).alias(f"_n_{m}"),
                 F.count_if(F.col(c) > 0.5).cast("bigint").alias(f"positive_{m}"),
                 F.count_if(F.col(f"tier_{m}") == "certain").cast("bigint").alias(f"certain_{m}")]
    return rows.groupBy("playerId").agg(*aggs)


def summarize_scored_stream(spark: SparkSession, scored_path: str, schema, models: Mapping[str, str],
                            summary: str, checkpoint: str) -> None:
    """Bring the summary table up to date with every new scored row, then stop.

    A trigger takes the players of all matches it has news of, also those that only an
    arrival now superseded had, and writes their new summaries to its own ``batch=<id>``
    folder (overwritten if the trigger is replayed). ``current_summary`` reads the newest
    row of every player.
    """
    stream = spark.readStream.schema(schema).parquet(scored_path)

    def write(news: DataFrame, batch_id: int) -> None:
        table = news.sparkSession.read.parquet(scored_path)
        players = (table.join(news.select("match_id").distinct(), "match_id", "left_semi")
                   .select("playerId").distinct())
        rows = scored_rows(news.sparkSession, scored_path).join(players, "playerId", "left_semi")
        (players.join(summary_from_sums(running_sums(rows, models), models), "playerId", "left")
         .fillna(0, ["match_count"]).write.mode("overwrite").parquet(f"{summary}/batch={batch_id}"))

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_summary(spark: SparkSession, summary: str) -> DataFrame:
    """Each player's newest summary row; players left without a match have none."""
    rows = spark.read.parquet(summary)
    cols = [c for c in rows.columns if c not in ("playerId", "batch")]
    latest = rows.groupBy("playerId").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_s"))
    return latest.select("playerId", *[F.col(f"_s.{c}").alias(c) for c in cols]).where(F.col("match_count") > 0)
