"""End-to-end jobs on the smallest tables: laws that hold whatever the exact values."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from matchguard.plans import collector, models, trainer


def test_model_roundtrip_scores_identically(spark, small_dir):
    out = models.model_roundtrip(spark, small_dir)
    assert out.count() > 0
    assert out.where(~F.col("same")).count() == 0


def test_collector_rerun_stores_nothing_new(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "matches")
    collect = lambda run: {r.match_id for r in collector.collect_cohort_matches(
        spark, small_dir, store_path=store, budget=1, run_id=run).collect()}
    stored = lambda: sorted(r[0] for r in spark.read.parquet(store).select("data.id").collect())
    first = collect("a")
    assert stored() == sorted(first) and len(first) == 1
    assert collect("a") == first and stored() == sorted(first)
    following = collect("b")
    assert following and following.isdisjoint(first) and stored() == sorted(first | following)
    assert set(os.listdir(store)) >= {"platform=kakao"}


def test_unreadable_store_is_an_error(spark, small_dir):
    broken = tempfile.mkdtemp(prefix="broken-")
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")
    with pytest.raises(Exception):
        collector.collect_cohort_matches(spark, small_dir, store_path=broken).count()


def test_class_balance_without_rows(spark):
    empty = spark.createDataFrame([], "banned int")
    assert tuple(trainer._balance(empty).first()) == (0, 0, 0, None)


def test_ingest_counts_laws(spark, small_dir):
    c = collector.ingest_counts(spark, small_dir).first()
    assert c.stored <= min(50, c.pending_matches)
    assert c.pending_matches <= c.distinct_matches


def test_large_fits_use_few_partitions():
    assert [models.fit_partitions(n) for n in (0, 800_000, 800_001, 8_000_000, 49_000_000)] == [8, 8, 24, 24, 72]


def test_fits_do_not_depend_on_input_partitions(spark):
    rows = spark.range(3000).selectExpr("id AS row_id", "id % 7 AS x", "cast(id % 7 > 3 OR id % 11 = 0 AS int) AS banned")
    parts = [[tuple(r) for r in models.fixed_partitions(rows.repartition(n), "row_id").collect()] for n in (3, 8)]
    assert parts[0] == parts[1]


def test_rebalanced_split_keeps_test_rows_out(spark, small_dir):
    split = trainer.train_test_split(spark, small_dir)
    reb = trainer.rebalanced_training_split(spark, small_dir)
    test_keys = split.where("part = 'test'").select("record_id", "pos")
    assert reb.join(test_keys, ["record_id", "pos"]).count() == 0
    assert reb.where("banned = 0 AND copies <> 1").count() == 0


def test_ttest_statistics_match_sql(spark, small_dir):
    from matchguard.plans import cohort_report
    from matchguard.plans.sql import COHORT_TTEST_POOLED_SQL, COHORT_TTEST_SQL

    from .conftest import duck_for
    from .helpers import duck_rows, rows_of

    con = duck_for(small_dir)
    cols = ["feature", "n_0", "n_1", "mean_0", "mean_1", "t", "df"]
    for job, sql in ((cohort_report.cohort_ttest, COHORT_TTEST_SQL),
                     (cohort_report.cohort_ttest_pooled, COHORT_TTEST_POOLED_SQL)):
        out = job(spark, small_dir)
        assert rows_of(out.select(*cols)) == duck_rows(con, sql, cols)
        assert out.where("p_value < 0 OR p_value > 1").count() == 0


def test_payload_quality_accounts_for_every_file(spark, small_dir):
    from matchguard.sources.payloads import STATUSES

    quality = collector.payload_quality(spark, small_dir)
    totals = quality.agg(*[F.sum(c).alias(c) for c in ("files", *STATUSES, "repeats")]).first()
    assert totals["files"] == sum(totals[s] for s in STATUSES)
    parsed = collector.parse_api_documents(spark, small_dir)
    ok = parsed.where("status = 'ok'")
    assert totals["ok"] == ok.count()
    assert totals["repeats"] == ok.count() - ok.select("match_id").distinct().count()


def test_collector_rerun_under_the_session_work_folder(spark, small_dir):
    from matchguard.session import scratch_path

    store = scratch_path(spark, "store-rerun")
    first = collector.collect_cohort_matches(spark, small_dir, store_path=store).count()
    again = collector.collect_cohort_matches(spark, small_dir, store_path=store)
    ids = spark.read.parquet(store).select("data.id")
    assert ids.count() == ids.distinct().count() == first == again.count()


def test_training_json_job_round_trips_every_record(spark, small_dir):
    from matchguard.sources.tables import read_table

    back = trainer.read_training_json(spark, small_dir)
    records = read_table(spark, small_dir, "training_records").where("source IN ('normal', 'banned')")
    assert back.count() == records.count()
    assert back.exceptAll(records.select(*back.columns)).count() == 0


def test_rejects_table_holds_every_bad_file(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="rejects-"), "rejects")
    status = collector.parse_api_documents(spark, small_dir, rejects_path=path)
    assert spark.read.parquet(path).count() == status.where("status <> 'ok'").count()


def test_collector_from_ingested_arrivals_matches_parsing(spark, small_dir):
    from matchguard.streaming import ingest

    root = tempfile.mkdtemp(prefix="arrivals-")
    ingest.run_ingest(spark, small_dir, f"{root}/store", f"{root}/q", f"{root}/ckpt")
    parsed = collector.collect_cohort_matches(spark, small_dir, store_path=f"{root}/a")
    from_store = collector.collect_cohort_matches(spark, small_dir, store_path=f"{root}/b",
                                                  arrivals_path=f"{root}/store")
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(tuple(r) for r in from_store.collect())
    cols = ["doc_id", "file_name", "landed_at", "data", "included"]
    a = spark.read.parquet(f"{root}/a").select(*cols)
    b = spark.read.parquet(f"{root}/b").select(*cols)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
