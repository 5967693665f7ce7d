"""Streaming jobs: same result for one batch or many, across a stop and restart."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchguard.operators import risk
from matchguard.streaming import ingest, scoring


def _split_landing(spark, tables_dir: str, parts: int, backwards: bool = False) -> str:
    """Copy match_files into a landing folder as ``parts`` files, in arrival order or the other way round."""
    landing = tempfile.mkdtemp(prefix="landing-")
    files = spark.read.parquet(os.path.join(tables_dir, "match_files.parquet"))
    ordered = files.withColumn("_n", F.ntile(parts).over(Window.orderBy("arrived_at", "file_id")))
    target = os.path.join(landing, "match_files.parquet")
    for i in sorted(range(1, parts + 1), reverse=backwards):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(target)
    os.symlink(os.path.join(tables_dir, "match_docs.parquet"), os.path.join(landing, "match_docs.parquet"))
    return landing


def test_ingest_batches_and_restart_match_one_batch(spark, small_dir):
    one = ingest.ingest_match_files(spark, small_dir)
    expected = sorted(tuple(r) for r in one.collect())
    landing = _split_landing(spark, small_dir, 3)
    root = tempfile.mkdtemp(prefix="ingest-")
    store, quarantine, ckpt = f"{root}/store", f"{root}/q", f"{root}/ckpt"
    ingest.run_ingest(spark, landing, store, quarantine, ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in ingest.stored_matches(spark, store).collect()) == expected
    ingest.run_ingest(spark, landing, store, quarantine, ckpt, max_files_per_trigger=1)
    assert ingest.stored_matches(spark, store).count() == len(expected)
    rejected = spark.read.parquet(quarantine)
    assert rejected.where("status = 'ok'").count() == 0


def _standin(df):
    score = F.least(F.lit(100.0), (8 * F.col("kills") + 10 * F.col("headshotKills")).cast("double")) / 100
    return df.withColumns({"score_a": score, "score_b": score})


def test_summary_stream_equals_batch(spark, small_dir):
    scores = {"a": "score_a", "b": "score_b"}
    landing = _split_landing(spark, small_dir, 4)
    root = tempfile.mkdtemp(prefix="score-")
    scoring.score_on_arrival(spark, landing, _standin, scores, f"{root}/scored", f"{root}/c1", max_files_per_trigger=1)
    scored = scoring.scored_rows(spark, f"{root}/scored")
    schema = spark.read.parquet(f"{root}/scored").schema
    scoring.summarize_scored_stream(spark, f"{root}/scored", schema, scores, f"{root}/sum", f"{root}/c2")
    streamed = sorted(tuple(r) for r in scoring.current_summary(spark, f"{root}/sum").collect())
    batch = scoring.summary_from_sums(scoring.running_sums(scored, scores), scores)
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert scored.groupBy("match_id", "playerId").count().where("count > 1").count() == 0
    tiers = scored.select(risk.risk_tier("score_a").alias("t"), "tier_a").where("t <> tier_a")
    assert tiers.count() == 0


def test_resume_under_the_session_work_folder(spark, small_dir):
    from matchguard.session import scratch_path

    landing = _split_landing(spark, small_dir, 2)
    root = scratch_path(spark, "ingest-resume")
    store, quarantine, ckpt = f"{root}/store", f"{root}/q", f"{root}/ckpt"
    ingest.run_ingest(spark, landing, store, quarantine, ckpt, max_files_per_trigger=1)
    first = ingest.stored_matches(spark, store).count()
    assert ingest.stored_matches(spark, store).select("match_id").distinct().count() == first
    ingest.run_ingest(spark, landing, store, quarantine, f"{root}/ckpt-new", max_files_per_trigger=1)
    assert ingest.stored_matches(spark, store).count() == first


def test_summary_stream_resumes_with_new_arrivals(spark, small_dir):
    """Scoring in two runs (half the files, then all) with a kept checkpoint gives the
    same final summary as scoring everything in one run."""
    scores = {"a": "score_a", "b": "score_b"}
    root = tempfile.mkdtemp(prefix="resume-")
    files = spark.read.parquet(os.path.join(small_dir, "match_files.parquet"))
    landing = os.path.join(root, "landing")
    target = os.path.join(landing, "match_files.parquet")
    ordered = files.withColumn("_n", F.ntile(2).over(Window.orderBy("arrived_at", "file_id")))
    ordered.where("_n = 1").drop("_n").coalesce(1).write.parquet(target)
    os.symlink(os.path.join(small_dir, "match_docs.parquet"), os.path.join(landing, "match_docs.parquet"))
    scored, summary = f"{root}/scored", f"{root}/sum"
    scoring.score_on_arrival(spark, landing, _standin, scores, scored, f"{root}/c1")
    schema = spark.read.parquet(scored).schema
    scoring.summarize_scored_stream(spark, scored, schema, scores, summary, f"{root}/c2")
    ordered.where("_n = 2").drop("_n").coalesce(1).write.mode("append").parquet(target)
    scoring.score_on_arrival(spark, landing, _standin, scores, scored, f"{root}/c1")
    scoring.summarize_scored_stream(spark, scored, schema, scores, summary, f"{root}/c2")
    got = sorted(tuple(r) for r in scoring.current_summary(spark, summary).collect())
    whole = scoring.scored_rows(spark, scored)
    want = scoring.summary_from_sums(scoring.running_sums(whole, scores), scores)
    assert got == sorted(tuple(r) for r in want.collect())
    assert spark.read.parquet(summary).select("batch").distinct().count() >= 2


def test_order_of_landing_does_not_matter(spark, small_dir):
    """The latest arrivals land first, one file a batch; stores and summaries are the same."""
    scores = {"a": "score_a", "b": "score_b"}
    found = []
    for parts, backwards in ((1, False), (4, True)):
        landing = _split_landing(spark, small_dir, parts, backwards)
        root = tempfile.mkdtemp(prefix="order-")
        ingest.run_ingest(spark, landing, f"{root}/store", f"{root}/q", f"{root}/c0", max_files_per_trigger=1)
        scoring.score_on_arrival(spark, landing, _standin, scores, f"{root}/scored", f"{root}/c1", max_files_per_trigger=1)
        schema = spark.read.parquet(f"{root}/scored").schema
        scoring.summarize_scored_stream(spark, f"{root}/scored", schema, scores, f"{root}/sum", f"{root}/c2")
        frames = (ingest.stored_matches(spark, f"{root}/store"), scoring.scored_rows(spark, f"{root}/scored"),
                  scoring.current_summary(spark, f"{root}/sum"))
        found.append([sorted(map(repr, df.collect())) for df in frames])
    assert found[0] == found[1]


def test_replayed_batch_counts_once(spark, small_dir):
    """A scored batch is written again, as after a failure, once its summary was made."""
    scores = {"a": "score_a", "b": "score_b"}
    root = tempfile.mkdtemp(prefix="replay-")
    batch = spark.read.parquet(os.path.join(small_dir, "match_files.parquet"))
    summaries = []
    for _ in range(2):
        scoring.score_batch(batch, 0, _standin, scores, f"{root}/scored")
        schema = spark.read.parquet(f"{root}/scored").schema
        scoring.summarize_scored_stream(spark, f"{root}/scored", schema, scores, f"{root}/sum", f"{root}/c")
        summaries.append(sorted(tuple(r) for r in scoring.current_summary(spark, f"{root}/sum").collect()))
    assert summaries[0] and summaries[0] == summaries[1]
