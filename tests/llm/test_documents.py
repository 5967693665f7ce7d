"""Operators on documents against plain versions, on rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchguard.llm import (
    license_scan, mixing, near_duplicates, ngram_classifier, packing, rule_forest, token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, rate string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [words(rng, rng.randint(60, 200)) for _ in range(12)]
    texts = [None, "", " \n\t ", "one", "one two three", "One  two\nthree", "ünï   code " * 30]
    for text in base:
        texts += [text, text.upper()]
        for share in (0.01, 0.03, 0.06, 0.1):
            parts = text.split()
            for i in rng.sample(range(len(parts)), max(1, int(share * len(parts)))):
                parts[i] = "changed"
            texts.append(" ".join(parts))
    texts += [words(rng, 9000), "same line\nsame line\n" * 40, "a%%% b### c&&& " * 40]
    # Columns size and rate clash with names that the operators use inside.
    return [(i, t, "en", rng.choice(["a", "a", "b", "é", None]), 0, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_groups(rows):
    def shingles(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.mark.parametrize("node", [near_duplicates.NODE, 4])
def test_near_duplicates_equal_all_pairs(docs, rows, node, monkeypatch):
    """With nodes of 4 documents at most, branching and the comparison in blocks do the work."""
    monkeypatch.setattr(near_duplicates, "NODE", node)
    monkeypatch.setattr(near_duplicates, "LEVELS", 2)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_one_of_each_group_stays_with_its_columns(docs, rows, nothing):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, g in plain_groups(rows).items() if g[2])
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_rows_with_repeated_or_missing_ids_are_copies_too(spark, docs):
    once = sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect())
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs.union(docs)).collect()) == once
    a, b = "one two three four five six seven", "another text of some more words than five"
    rows = [(None, a), (None, a), (None, b), (3, b), (4, "a third text"), (4, "and a fourth one")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_mix_comes_near_targets_and_agrees_on_reruns(spark, nothing):
    data = [(i, "w " * (1 + i % 50), "en", s, 0, None, None)
            for i, s in enumerate(["big"] * 900 + ["mid"] * 300 + ["tiny"] * 10 + [None] * 200)]
    docs = spark.createDataFrame(data, SCHEMA)
    held = Counter()
    for r in data:
        held[r[3]] += 1 + r[0] % 50
    weights, total, full = {"big": 1, "mid": 2, "tiny": 3, None: 1}, sum(held.values()), set()
    while True:
        level = (total - sum(3 * held[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and w * level > 3 * held[s]}
        if not over:
            break
        full |= over
    target = {s: 3 * held[s] if s in full else w * level for s, w in weights.items()}
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    rates = {r.mix_source: r.target for r in mixing.source_rates(sizes).collect()}
    assert rates == pytest.approx(target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken, first = Counter(), Counter(r.doc_id for r in mixed.collect())
    for d, n in first.items():
        assert n <= 3
        taken[data[d][3]] += n * (1 + d % 50)
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    assert first == Counter(r.doc_id for r in mixing.mix_documents(docs.repartition(5)).collect())
    assert mixing.mix_documents(nothing).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack_best_fit(packing.token_pieces(docs, path)).collect()
    texts, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(texts[r.doc_id]) and r.length * 4 == len(r.ids)
        texts[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(texts[d], dtype="<u4").tolist() == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    least = sum(len(t) for t in texts.values()) / 4 / packing.CAPACITY
    assert len(sequences) <= least * 1.1 + 4
    assert packing.pack_best_fit(packing.token_pieces(nothing, path)).count() == 0


def test_many_small_partitions_leave_few_open_sequences(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(before, ("400", "false")):
            spark.conf.set(k, v)
        pieces = spark.range(4000).selectExpr("id doc_id", "0 piece", "1000L length")
        placed = packing.pack_best_fit(pieces).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({(r.sequence_id, r.offset) for r in placed}) == 4000
    assert len({r.sequence_id for r in placed}) <= 1000 + packing.TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_open_sequences_close_the_fullest_first():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # 7 of 10 was the fullest when the third opened


def test_context_limits_equal_plain_sums(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    lengths = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    got = token_counts.context_limits(token_counts.encoded_lengths(docs, path)).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.context_limit for n in lengths) / len(lengths))
    assert token_counts.context_limits(token_counts.encoded_lengths(nothing, path)).count() == 0


def test_rule_counts_equal_plain_counts(docs, rows):
    got = {r.doc_id: tuple(r.c)[:5] for r in docs.select("doc_id", rule_forest.rule_counts().alias("c")).collect()}
    for d, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = defaultdict(list)
        for i in range(len(w) - 2):
            at[tuple(w[i:i + 3])].append(i)
        again = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[d] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                          len(lines) - len(set(lines)), len(again))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, and made-up junk of three kinds."""
    rng = random.Random(9)
    data, labels = [], []
    for i in range(400):
        text, good = words(rng, rng.randint(60, 150)).capitalize() + ".", i % 4 != 0
        if not good:
            text = [text.replace(" ", "%%% "), text.upper().replace(" ", "!! "), text.replace(" ", " | ")][i // 4 % 3]
        data.append((i, text, "en", "a", 0, None, None))
        labels.append((i, int(good)))
    return (spark.createDataFrame(data, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int"))


def test_rules_and_classifier_tell_junk_on_held_out_rows(labelled, nothing):
    docs, labels = labelled
    learnt, bad = labels.where("doc_id % 5 != 0"), lambda i: i % 4 == 0
    forest = rule_forest.fit_rule_forest(docs, learnt)
    weights = ngram_classifier.fit_quality_weights(docs, learnt)
    for kept in (rule_forest.keep_good_documents(docs, forest), ngram_classifier.keep_well_written(docs, weights)):
        assert kept.columns == docs.columns
        held_out = {r.doc_id for r in kept.collect() if r.doc_id % 5 == 0}
        assert sum(bad(i) == (i in held_out) for i in range(0, 400, 5)) <= 3
    assert rule_forest.keep_good_documents(nothing, forest).count() == 0
    assert ngram_classifier.keep_well_written(nothing, weights).count() == 0


def test_no_labels_reject_nothing_but_rule_breakers(docs, labelled):
    none = labelled[1].limit(0)
    judged = rule_forest.judge_documents(docs, rule_forest.fit_rule_forest(docs, none)).collect()
    assert all(r.kept != r.base_failed for r in judged)
    weights = ngram_classifier.fit_quality_weights(docs, none)
    assert {r[0] for r in docs.select(ngram_classifier.quality_score(weights)).collect()} == {0.5}


def test_rules_learn_from_every_labelled_document(spark):
    """Made-up texts, of which only the few that come last by their keys' hash are bad."""
    from pyspark.sql import functions as F

    ids = spark.range(20_400).toDF("doc_id").orderBy(F.xxhash64("doc_id")).toPandas()["doc_id"]
    bad = set(ids[-200:].tolist())
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(20_400)], "doc_id bigint, quality int")
    prose = "concat_ws(' ', transform(sequence(1, 60), i -> concat('word', i)))"
    docs = labels.selectExpr("doc_id", f"if(quality = 1, {prose}, translate({prose}, 'o', '%')) text").repartition(4)
    judged = rule_forest.judge_documents(docs, rule_forest.fit_rule_forest(docs, labels))
    assert {r.doc_id for r in judged.where("not kept").collect()} == bad


def test_rejecting_score_is_the_best_split_of_all(spark):
    rng = random.Random(4)
    scores = [(round(rng.gauss(0.4 if i % 3 else 0.6, 0.08), 3), i % 3 != 0) for i in range(900)]
    good, poor = ([s for s, g in scores if g == side] for side in (True, False))
    share = lambda side, cut: sum(s <= cut for s in side) / len(side)
    cuts = sorted({s for s, _ in scores})
    best = max((c for c in cuts if share(good, c) >= 0.95), key=lambda c: (1 - share(poor, c) + share(good, c), -c))
    found = rule_forest.calibrated(spark.createDataFrame(scores, "score double, good boolean").repartition(5), 0.95)
    assert found == (best + cuts[cuts.index(best) + 1]) / 2


def test_license_scan_finds_phrases_and_notices(spark):
    filler = "lorem ipsum dolor " * 40
    texts = [None, "", filler + "Released under the MIT License. " + filler, "CC-BY cc by", "éMIT License",
             filler + "This program: YOU can redistribute it and/or modify it under the\nterms of the GNU Lesser Public"
             " License as published by the Free Software Foundation " + filler, "the terms of this and that"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i].n_base for i in range(7)] == [0, 0, 1, 2, 0, 0, 0]
    assert (got[2].first_word, got[2].last_word, got[2].labels) == (123, 123, "mit,mit-short")
    assert (got[3].first_word, got[3].last_word, got[3].base_labels) == (0, 2, "cc-by")
    assert got[5].labels == "gpl-notice" and 0.8 <= got[5].score < 1
    assert got[6].labels == "" and got[6].score == 0 and got[0].first_word is None


@pytest.mark.parametrize("text, labels", [
    ("The book was released in May under the old title; mit der license of its author", ""),
    ("The film was released under the title, with a license", ""),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC-SA 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"),
    ("Released under an MIT license", "mit,mit-short")])
def test_short_notices_need_their_order_and_telling_words(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert license_scan.scan_licenses(docs).first().labels == labels


def test_long_notices_are_found_anywhere(spark):
    rng = random.Random(3)
    notices = {f"made-up-{n}": " ".join(f"w{n}x{i}" for i in range(n)) for n in (50, 90, 700)}
    rows = [(i, words(rng, 17 * i) + f" {text} " + words(rng, 40), label)
            for i, (label, text) in enumerate([*notices.items()] * 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(docs, notices=notices).collect()}
    assert got == {i: (label, 1.0) for i, _, label in rows}


def test_checksums_of_pieces(docs):
    from pyspark.sql import functions as F

    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.c == zlib.crc32(bytes(r.ids)) for r in pieces.withColumn("c", F.crc32("ids")).collect())


def test_clashing_columns_and_broken_texts_change_nothing(spark, labelled):
    """Names that the operators use inside, and bytes that are no UTF-8."""
    docs, labels = labelled
    odd = docs.selectExpr("*", "'x' good", "0 label_id", "1 kept", "'y' row", "'z' document", "7 row_of_copies")
    forest = rule_forest.fit_rule_forest(odd, labels)
    weights = ngram_classifier.fit_quality_weights(odd, labels)
    for before, after in [(rule_forest.keep_good_documents(docs, forest), rule_forest.keep_good_documents(odd, forest)),
                          (ngram_classifier.keep_well_written(docs, weights), ngram_classifier.keep_well_written(odd, weights)),
                          (near_duplicates.keep_one_of_each(docs), near_duplicates.keep_one_of_each(odd))]:
        assert after.columns == odd.columns
        assert sorted(r.doc_id for r in after.collect()) == sorted(r.doc_id for r in before.collect())
    broken = docs.limit(1).selectExpr("doc_id", "cast(concat(cast('ab ' as binary), X'FF41', X'20C3A9') as string) text", "source")
    assert rule_forest.judge_documents(broken, forest).first().n_words == 3
    assert packing.token_pieces(broken, packing.tokenizer_file()).count() == 1


def test_fitting_the_rules_counts_labelled_texts_only(labelled):
    """No filter on counts lies below the join, where it would count every text."""
    docs, labels = labelled
    plan = rule_forest.labelled_sample(docs, labels, 10).select("good", rule_forest.rule_counts().alias("c"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("ArrowEvalPython") < text.index("Join")


def test_pipeline_from_start_to_end(spark, tmp_path):
    """Made-up prose, junk and copies: junk and copies go, every other document is packed or thinned."""
    import corpus_pipeline

    rng = random.Random(12)
    data, labels = [], []
    for i in range(300):
        text, good = words(rng, rng.randint(80, 160)).capitalize() + ".", i % 4 != 0
        data.append((i, text if good else text.replace(" ", " %%% "), "en", rng.choice(["a", "b"]), 0))
        labels.append((i, int(good), 0))
    data += [(1000 + i, *row[1:]) for i, row in enumerate(data[1:40:2])] + [(2000, None, "en", None, 0)]
    spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert ids <= {i for i in range(300) if i % 4} and len(ids) > 120
    assert all(r.offset + r.length <= packing.CAPACITY for r in packed)
