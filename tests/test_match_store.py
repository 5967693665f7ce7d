"""The match store's buckets, histories that see ingested matches, and labels for stored ones."""

from pyspark.sql import functions as F

from matchguard.plans import trainer
from matchguard.sources.tables import read_table
from matchguard.streaming import ingest


def test_a_batch_reads_only_the_buckets_it_touches(spark, small_dir, tmp_path):
    ingest.run_ingest(spark, small_dir, f"{tmp_path}/s", f"{tmp_path}/q", f"{tmp_path}/c")
    store = spark.read.parquet(f"{tmp_path}/s")
    assert store.where(F.col("bucket") != ingest.match_bucket()).count() == 0
    one = store.limit(1).select("match_id")
    seen = ingest.in_buckets_of(store, one)
    assert seen.join(one, "match_id").count() == 1
    read, held = len(seen.inputFiles()), len(store.inputFiles())
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert held >= read and "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert ingest.in_buckets_of(store, one.limit(0)).count() == 0


def test_labels_are_the_players_own(spark, small_dir):
    rows = trainer.label_stored_matches(spark, small_dir)
    assert rows.count() == rows.select("match_id", "playerId").distinct().count() > 0
    items = (read_table(spark, small_dir, "player_lookups").where("status = 200")
             .select("requested_at", "request_id", F.posexplode("data").alias("pos", "i")).collect())
    latest = {}
    for r in sorted(items, key=lambda r: (r.requested_at, r.request_id, -r.pos)):
        if r.i and r.i.id:
            latest[r.i.id] = int(bool(r.i.attributes and r.i.attributes.banType not in (None, "Innocent")))
    assert all(latest[r.playerId] == r.banned for r in rows.collect())
    assert rows.where("killPlace <= 0 or killPlace > 1 or winPlace <= 0 or winPlace > 1").count() == 0


def test_a_store_without_matches_gives_no_rows(spark, small_dir, tmp_path):
    files = read_table(spark, small_dir, "match_files").withColumn("body", F.lit("no JSON"))
    ingest.ingest_batch(files, 0, read_table(spark, small_dir, "match_docs"), f"{tmp_path}/s", f"{tmp_path}/q")
    assert ingest.stored_matches(spark, f"{tmp_path}/s").count() == 0
    assert ingest.stored_documents(spark, f"{tmp_path}/s").count() == 0
    assert spark.read.parquet(f"{tmp_path}/q").count() == files.count()
