"""Fingerprint groups, vector codes and the filter audit against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash

from matchguard.llm import filter_audit, simhash_groups, vector_codes
from matchguard.llm.hot_keys import attach

DOCS = "doc_id bigint, text string, source string, print string, bucket string, fails string, part string, n string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice("red green blue cyan gold grey pink teal".split()) + str(rng.randint(0, 40))
                              for _ in range(n))
    texts = [None, "", " \n\t ", "one", "One two", "one two", "one  two\nthree", "ünï   code " * 30, "Äpfel #1 " * 60]
    for text in [some(rng.randint(30, 300)) for _ in range(12)]:
        texts += [text, text, text.upper(), text + " *"]
        for n in (1, 2, 4):
            parts = text.split()
            for i in rng.sample(range(len(parts)), n):
                parts[i] = "changed"
            texts.append(" ".join(parts))
    texts.append(some(70_000))
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["a", "a", "b", "", None]), *["x"] * 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def plain_print(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Key -> smallest key that links of three bits or fewer reach."""
    group = {}
    for start in sorted(prints):
        if start not in group:
            reached = [start]
            group[start] = start
            while reached:
                one = prints[reached.pop()]
                new = [k for k, p in prints.items() if k not in group and (p ^ one).bit_count() <= 3]
                group.update(dict.fromkeys(new, start))
                reached += new
    return group


@pytest.mark.parametrize("bucket", [simhash_groups.BUCKET, 2])
def test_fingerprint_groups_equal_all_pairs(docs, rows, bucket):
    prints = {r[0]: plain_print(r[1]) for r in rows}
    want = {k: (f"{prints[k]:016x}", g) for k, g in plain_groups(prints).items()}
    got = simhash_groups.fingerprint_groups(docs, bucket).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("bucket", [simhash_groups.BUCKET, 30, 2])
def test_links_connect_crowded_prints(spark, bucket):
    """Chains of near prints; with small buckets the chains grow to the whole ring."""
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        near = [rng.getrandbits(64)]
        for _ in range(50):
            near.append(rng.choice(near) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
        prints.update(near)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = simhash_groups.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), bucket)
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 3 for r in found.collect())
    got = {r.doc_id: r.component for r in simhash_groups.linked_groups(found).collect()}
    assert {p: got.get(p, p) for p in signed} == plain_groups(signed)


def test_repeated_and_missing_ids_are_judged_by_their_texts(spark, docs):
    a, b = "one two three four five", "something else entirely in here"
    given = spark.createDataFrame([(5, a), (None, a), (5, b), (9, b), (None, "a third text of its own")], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_groups.fingerprint_groups(given).collect()), key=str)
    assert got == [(5, 5), (5, 5), (9, 5), (None, 5), (None, None)]
    assert simhash_groups.fingerprint_groups(docs.limit(0)).count() == 0


def test_attach_treats_frequent_rare_and_null_keys_alike(spark):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 9 + ["b", "b", "c", None, None])], "k string, i int")
    table = spark.createDataFrame([("a", 1, 9), ("b", 2, 2), ("c", 3, 1), (None, 4, 2)], "k string, v int, rows int")
    for frequent in (1, 2, 9):
        got = attach(left, table, "k", "rows", frequent)
        assert got.columns == ["k", "i", "v"]
        assert sorted((r.i, r.v) for r in got.collect()) == list(enumerate([1] * 9 + [2, 2, 3, 4, 4]))


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, x: min((apart(x, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            for p, x in enumerate(cut(v)):
                members[p, nearest(p, x)[1]].append(x)
        books = [[tuple(sum(c) // len(c) for c in zip(*members[p, i])) if (p, i) in members else e
                  for i, e in enumerate(book)] for p, book in enumerate(books)]
    found = {i: [nearest(p, x) for p, x in enumerate(cut(v))] for i, v in kept}
    text = ",".join(str(x) for book in books for e in book for x in e)
    return ({i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("step", [0.001, 0.05])
def test_vector_codes_equal_comparing_all_entries(spark, step):
    """With coarse steps many distances tie."""
    rng = np.random.default_rng(3)
    rows = [(int(i), (np.round(v / step) * step).tolist(), label) for i, v, label in
            zip(rng.permutation(500), rng.normal(0, 0.3, (500, 16)), [None, 1, 2, 2, 2] * 100)]
    rows += [(600, None, 1), (601, [], 1), (602, [0.1, None] * 8, 1), (603, [math.nan] * 16, 2), (604, [math.inf] * 16, 2),
             (605, [0.0] * 16, None), (606, rows[0][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4)
    got = vector_codes.compress_vectors(vectors, parts=4, entries=20).collect()
    want, digest = plain_codes(rows, 4, 20, 2)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels, total = {i: label for i, _, label in rows}, defaultdict(int)
    for i, (_, error) in want.items():
        total[labels[i]] += error
    assert all(r.label_error == total[labels[r.vec_id]] for r in got)


def test_few_odd_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    given = [(1, [0.5, 1e300]), (1, [0.5, 1e300]), (2, [1.0, 2.0]), (3, [1.0])]
    got = vector_codes.compress_vectors(spark.createDataFrame(given, schema), parts=2).collect()
    assert sorted((r.vec_id, r.error) for r in got) == [(1, 0), (1, 0), (2, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame(given, schema), parts=3)


def plain_audit(rows, good, toxic):
    """Every order of the filters applied to every document, one after another."""
    def fails(row):
        w, text = words(row[1]), row[1] or ""
        smaller = any((r[1] or "") == text and r[0] < row[0] for r in rows)
        return {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller}

    failed, found, gone_in_all = {r[0]: fails(r) for r in rows}, {}, defaultdict(int)
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if failed[d][f]]
                left = [d for d in left if not failed[d][f]]
                gone_in_all[part, f] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(failed[d][f] for d in own) - len(gone),
                    sum(failed[d][f] and sum(failed[d].values()) == 1 for d in own),
                    sum(d in good for d in gone), sum(d in toxic for d in gone))
    return {k: (*v, gone_in_all[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_audit_equals_applying_every_order(spark, docs, rows):
    ids = [r[0] for r in rows]
    good, toxic = set(ids[::2]), set(ids[::5])
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in ids[:-9]] + [(ids[0], 1, None), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels).collect()
    known = set(ids[:-9])
    want = plain_audit(rows, good & known, toxic & known)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_audit_counts_rows_with_repeated_or_missing_ids(spark, docs):
    given = [(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s"), (None, "b", "s"), (None, "b", "s")]
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(spark.createDataFrame(given, "doc_id bigint, text string, source string"), labels)
    first = got.where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (2, 4)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
