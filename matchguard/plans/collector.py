"""Collector jobs: from leaderboards and player profiles to stored match documents.

The collector seeds players from a leaderboard, keeps one ban cohort, expands their
match lists to distinct match ids, removes the ones already stored, picks up to a budget
of fetchable ones in a fixed order and stores each once, tagged with the run's settings.
Here the API responses are tables that have already landed, so one run is one Spark
plan; the stage counts come from the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchguard.operators import leaderboards as lb
from matchguard.operators import matches, profiles
from matchguard.session import read_parquet_if_present, scratch_path
from matchguard.sources import payloads
from matchguard.sources.tables import read_table

DEFAULT_BUDGET = 50
DEFAULT_RUN = "first"


def leaderboard_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids of every leaderboard snapshot, in order, repeats kept."""
    return lb.leaderboard_players(read_table(spark, tables_dir, "leaderboards"))


def leaderboard_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile of each player listed on each snapshot."""
    return lb.leaderboard_profiles(read_table(spark, tables_dir, "leaderboards"),
                                   read_table(spark, tables_dir, "player_lookups"))


def leaderboard_ban_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned share of the profiled players of each snapshot."""
    return lb.leaderboard_ban_share(read_table(spark, tables_dir, "leaderboards"),
                                    read_table(spark, tables_dir, "player_lookups"))


def ban_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ban decision of every returned profile item."""
    return profiles.ban_status(read_table(spark, tables_dir, "player_lookups"))


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal or abnormal cohort of every profiled player, by latest ban status."""
    return profiles.cohort_filter(read_table(spark, tables_dir, "player_lookups"))


def player_match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered player-match links of each player's latest match list."""
    latest = profiles.latest_items(profiles.profile_items(read_table(spark, tables_dir, "player_lookups")))
    return profiles.player_match_edges(latest)


def distinct_match_ids(spark: SparkSession, tables_dir: str, platform: str = "kakao",
                       cohort: str = "normal") -> DataFrame:
    """Distinct matches listed by one cohort's players on one platform."""
    return matches.distinct_match_ids(read_table(spark, tables_dir, "player_lookups"), platform, cohort)


def pending_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed matches the store does not hold yet."""
    return matches.pending_matches(read_table(spark, tables_dir, "player_lookups"),
                                   read_table(spark, tables_dir, "match_docs"))


def tag_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-write-wins provenance tag and document count of each stored match."""
    return matches.tag_provenance(read_table(spark, tables_dir, "match_docs"))


def match_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stats row per player per stored match."""
    return matches.match_participants(read_table(spark, tables_dir, "match_docs"))


def game_mode_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows of the modes the models were built for."""
    parts = matches.match_participants(read_table(spark, tables_dir, "match_docs"))
    return matches.game_mode_filter(parts).select("match_id", "playerId", "gameMode")


def activity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant rows with some damage and a minimum survival time."""
    parts = matches.match_participants(read_table(spark, tables_dir, "match_docs"))
    return matches.activity_filter(parts).select("match_id", "playerId", "damageDealt", "timeSurvived")


def parse_api_documents(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Every raw match payload classified, with typed fields for valid ones; the files
    that are not valid are also written to a rejects table with their status."""
    status = payloads.payload_status(read_table(spark, tables_dir, "match_files")).persist()
    status.where(F.col("status") != "ok").select("file_id", "status").write.mode("overwrite").parquet(
        rejects_path or scratch_path(spark, "payload-rejects"))
    return status


def fetchable_match_ids(files: DataFrame) -> DataFrame:
    """Distinct match ids that some file delivers as a valid payload."""
    return payloads.parse_match_payloads(files).where(F.col("status") == "ok").select("match_id").distinct()


def first_n_in_order(ids: DataFrame, n: int) -> DataFrame:
    """The first ``n`` ids in code-point order, with a 1-based rank (a top-n, not a sample)."""
    top = ids.orderBy("match_id").limit(n)
    return top.select("match_id", F.row_number().over(Window.orderBy("match_id")).cast("int").alias("rank"))


def ingest_budget(spark: SparkSession, tables_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Pending matches to fetch this run: the first ``budget`` fetchable ones by id."""
    pending = matches.pending_matches(read_table(spark, tables_dir, "player_lookups"),
                                      read_table(spark, tables_dir, "match_docs"))
    fetchable = pending.join(fetchable_match_ids(read_table(spark, tables_dir, "match_files")),
                             "match_id", "left_semi")
    return first_n_in_order(fetchable, budget)


@dataclass
class CollectorRun:
    """The DataFrames of one collector run, stage by stage."""

    leaderboard_ids: DataFrame
    profiled: DataFrame
    cohort: DataFrame
    candidates: DataFrame
    pending: DataFrame
    selected: DataFrame
    documents: DataFrame


def _stored_ids(spark: SparkSession, docs: DataFrame, store_path: str | None, run_id: str) -> DataFrame:
    """Matches stored before the run; what the run itself has stored is still its own to choose."""
    stored = matches.stored_match_ids(docs)
    extra = read_parquet_if_present(spark, store_path)
    if extra is not None:
        extra = extra.where(F.col("run_id").cast("string") != run_id)
        stored = stored.unionByName(matches.stored_match_ids(extra.select("data", "file_name"))).distinct()
    return stored


def plan_collector_run(spark: SparkSession, tables_dir: str, platform: str = "kakao",
                       game_mode: str = "squad", user_type: str = "normal",
                       budget: int = DEFAULT_BUDGET, store_path: str | None = None,
                       arrivals_path: str | None = None, run_id: str = DEFAULT_RUN) -> CollectorRun:
    """Build every stage of one collector run as DataFrames (nothing runs yet).

    ``arrivals_path`` names a match store written by the streaming ingest
    (``streaming.ingest``); when given, fetchable matches and their documents come from
    it, already parsed and de-duplicated, instead of parsing every landing payload again.
    """
    if user_type not in ("normal", "abnormal"):
        raise ValueError("user_type must be 'normal' or 'abnormal'")
    boards = read_table(spark, tables_dir, "leaderboards")
    lookups = read_table(spark, tables_dir, "player_lookups")
    docs = read_table(spark, tables_dir, "match_docs")
    files = read_table(spark, tables_dir, "match_files")

    snapshot = lb.latest_snapshot(boards, platform, game_mode)
    board_ids = lb.leaderboard_players(snapshot).select(F.col("player_id").alias("playerId"))
    latest = profiles.latest_items(profiles.profile_items(lookups.where(F.col("platform") == platform)))
    profiled = latest.join(board_ids.where(F.col("playerId").isNotNull()).distinct(), "playerId", "left_semi")
    cohort = profiled.where(profiles.is_banned() == F.lit(user_type == "abnormal"))
    candidates = (cohort.select(F.explode("matches").alias("m"))
                  .select(F.col("m.id").alias("match_id")).where(F.col("match_id").isNotNull()).distinct())
    pending = candidates.join(_stored_ids(spark, docs, store_path, run_id), "match_id", "left_anti")

    arrivals = read_parquet_if_present(spark, arrivals_path)
    if arrivals is not None:
        # One row per match at its earliest valid arrival, parsed at ingest.
        arrivals = payloads.earliest_arrivals(arrivals)
        valid = arrivals.select("match_id", "file_id", "arrived_at")
    else:
        # Three narrow columns per valid file, kept for the run: the full payloads are
        # parsed once here and again only for the files that are stored.
        valid = (payloads.parse_match_payloads(files).where(F.col("status") == "ok")
                 .select("match_id", "file_id", "arrived_at").persist())
    fetchable = pending.join(valid.select("match_id").distinct(), "match_id", "left_semi")
    chosen = first_n_in_order(fetchable, budget).select("match_id")
    selected = chosen.select(
        "match_id", F.lit(platform).alias("platform"), F.lit(game_mode).alias("game_mode"),
        F.lit(user_type).alias("user_type"))
    if arrivals is not None:
        stored = arrivals.join(chosen, "match_id", "left_semi").select(
            F.col("file_id").alias("doc_id"), F.concat(F.col("match_id"), F.lit(".json")).alias("file_name"),
            F.col("arrived_at").alias("landed_at"),
            F.struct(F.col("data.type").alias("type"), F.col("match_id").alias("id"),
                     F.col("data.attributes").alias("attributes")).alias("data"),
            "included")
    else:
        # Each chosen match is stored from its earliest valid arrival; only those (at
        # most ``budget``) files are parsed again in full.
        first_arrival = Window.partitionBy("match_id").orderBy("arrived_at", "file_id")
        chosen_files = (valid.join(chosen, "match_id", "left_semi")
                        .withColumn("_r", F.row_number().over(first_arrival)).where(F.col("_r") == 1)
                        .select("file_id"))
        stored = payloads.payloads_as_documents(
            payloads.parse_match_payloads(files.join(chosen_files, "file_id", "left_semi")))
    documents = (
        stored
        .withColumn("pipeline_settings", F.struct(
            F.lit(platform).alias("platform"), F.lit(game_mode).alias("game_mode"),
            F.lit(user_type).alias("user_type")))
        .withColumns({"platform": F.lit(platform), "game_mode": F.lit(game_mode),
                      "user_type": F.lit(user_type), "run_id": F.lit(run_id)})
    )
    return CollectorRun(board_ids, profiled, cohort, candidates, pending, selected, documents)


def store_documents(run: CollectorRun, store_path: str) -> int:
    """Write the run's documents to its own partition of the store, which a rerun replaces."""
    docs = run.documents.persist()
    n = docs.count()
    if n:
        (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("platform", "game_mode", "user_type", "run_id").parquet(store_path))
    docs.unpersist()
    return n


def collect_cohort_matches(spark: SparkSession, tables_dir: str, platform: str = "kakao",
                           game_mode: str = "squad", user_type: str = "normal",
                           budget: int = DEFAULT_BUDGET, store_path: str | None = None,
                           arrivals_path: str | None = None, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Run the collector once and store its new matches; returns the chosen matches.

    Running the same ``run_id`` again chooses and stores the same matches; a new one takes
    the next.
    """
    store_path = store_path or scratch_path(spark, "match-store")
    run = plan_collector_run(spark, tables_dir, platform, game_mode, user_type, budget, store_path,
                             arrivals_path, run_id)
    selected = run.selected.persist()
    selected.count()
    store_documents(run, store_path)
    return selected


def ingest_counts(spark: SparkSession, tables_dir: str, platform: str = "kakao",
                  game_mode: str = "squad", user_type: str = "normal",
                  budget: int = DEFAULT_BUDGET, arrivals_path: str | None = None) -> DataFrame:
    """Stage counts of one collector run, as one row."""
    run = plan_collector_run(spark, tables_dir, platform, game_mode, user_type, budget,
                             arrivals_path=arrivals_path)
    stages = {
        "leaderboard_players": run.leaderboard_ids,
        "profiled_players": run.profiled.select("playerId").distinct(),
        "cohort_players": run.cohort.select("playerId").distinct(),
        "distinct_matches": run.candidates,
        "pending_matches": run.pending,
        "stored": run.selected,
    }
    counts = {name: df.count() for name, df in stages.items()}
    return spark.createDataFrame([counts], ", ".join(f"{k} bigint" for k in counts))


def ban_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players seen banned, when they were first seen banned and last seen innocent."""
    return profiles.ban_transitions(read_table(spark, tables_dir, "player_lookups"))


def match_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stored matches took to land after they were played, per platform.

    Per platform of the match (``data.attributes.shardId``, else the run's tag): stored
    documents, the median, 95th percentile and maximum lag in hours between the match's
    creation and its landing, and the share that landed ten or more days late.
    Quantiles are exact (distributed running counts over the lag histogram).
    """
    from matchguard.operators.ranking import exact_quantiles

    docs = read_table(spark, tables_dir, "match_docs")
    lag = docs.select(
        F.coalesce(F.col("data.attributes.shardId"), F.col("pipeline_settings.platform")).alias("platform"),
        ((F.unix_micros("landed_at") - F.unix_micros("data.attributes.createdAt")) / 3.6e9).alias("lag_hours"),
    ).where(F.col("lag_hours").isNotNull() & F.col("platform").isNotNull())
    stats = lag.groupBy("platform").agg(
        F.count("*").alias("documents"), F.max("lag_hours").alias("max_lag_hours"),
        (F.count_if(F.col("lag_hours") >= 240) / F.count("*")).alias("late_share"))
    quants = exact_quantiles(lag, ["platform"], "lag_hours", (0.5, 0.95))
    return stats.join(quants, "platform").select(
        "platform", "documents", F.col("q_0").alias("median_lag_hours"), F.col("q_1").alias("p95_lag_hours"),
        "max_lag_hours", "late_share")


def payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving payloads per landing platform and arrival day, counted by status.

    Columns: platform (the landing path's second segment), day (UTC arrival date), files,
    ok, empty, malformed, error_payload, missing_key, and repeats: valid files whose match
    had already arrived validly earlier (arrived_at, then file_id).
    """
    parsed = payloads.parse_match_payloads(read_table(spark, tables_dir, "match_files"))
    # Files without a match stand alone, each under its own id.
    match = F.coalesce("match_id", F.concat(F.lit("file "), F.col("file_id")))
    first = Window.partitionBy(match).orderBy("arrived_at", "file_id")
    ranked = parsed.select(
        F.element_at(F.split("path", "/"), 2).alias("platform"), F.to_date("arrived_at").alias("day"),
        "status", "match_id", "arrived_at", "file_id",
    ).withColumn("_nth", F.when(F.col("status") == "ok", F.row_number().over(first)))
    return ranked.groupBy("platform", "day").agg(
        F.count("*").alias("files"),
        *[F.count_if(F.col("status") == s).alias(s) for s in payloads.STATUSES],
        F.count_if(F.col("_nth") > 1).alias("repeats"))
