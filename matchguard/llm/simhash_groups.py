"""Near-duplicate documents by SimHash fingerprints, joined by pigeonring filtering.

A fingerprint has 64 bits, seen as a ring of four segments. If two fingerprints differ in
at most three bits, then from some segment on every chain of 1, 2, 3 and 4 consecutive
segments differs in at most 0, 1, 2 and 3 bits, its share of the distance. Only such
pairs get as far as the full comparison.

To meet without comparing all pairs, a fingerprint goes into buckets: from every start it
names the values of its chain with some of its zero bits set, as many as the chain's
budget allows. Two fingerprints with a viable chain both name the chain that has the bits
of either. Buckets start at chains of two segments. One that holds too many fingerprints
is not compared; its chains grow by a segment, which splits it, up to the whole ring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.llm.hot_keys import attach
from matchguard.llm.near_duplicates import linked_groups
from matchguard.llm.words import map_rows, mixed, text_bytes
from matchguard.session import work_root

SHINGLE = 3
HASH_SEED = 42
DISTANCE = 3
SEGMENTS, SEGMENT_BITS = 4, 16
#: Fingerprints that a bucket may have to be compared, unless its chains are whole rings.
BUCKET = 20_000

#: Every 16-bit value with at most ``DISTANCE`` bits set, fewest first, and its number of bits.
MARKS = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
MARKS = MARKS[np.argsort(np.bitwise_count(MARKS), kind="stable")]
MARKS = MARKS[np.bitwise_count(MARKS) <= DISTANCE]
MARK_BITS = np.bitwise_count(MARKS).astype(np.int8)

CHAINS = "bucket bigint, print bigint, start tinyint, spent tinyint"


def fingerprint(content: bytes) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words.

    A bit is set if it is set in over half the hashes of the text's shingles, repeats
    included. A-Z are lower-cased; a text with fewer words is one shingle.
    """
    words = content.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE))) if len(words) > SHINGLE else [words]
    digest, set_in, count = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64), 0
    for some in batched(shingles, 65_536):
        hashes = np.frombuffer(b"".join([digest(b" ".join(s), HASH_SEED) for s in some]), dtype=np.uint8)
        set_in += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        count += len(some)
    return int.from_bytes(np.packbits(2 * set_in > count).tobytes(), signed=True)


def document_prints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) of every document; a null text has no words."""
    return map_rows(docs, {"doc_id": "doc_id", "content": text_bytes()}, "doc_id bigint, print bigint",
                    lambda rows: ((doc_id, fingerprint(content)) for doc_id, content in rows))


def budget(segments: int) -> int:
    """Bits in which a chain of so many segments may differ."""
    return segments * DISTANCE // SEGMENTS


def longer_chains(bucket: np.ndarray, prints: np.ndarray, start: np.ndarray, spent: np.ndarray,
                  segments: int) -> tuple[np.ndarray, ...]:
    """The chains after their next segment, which makes them ``segments`` long: one for each
    choice of the segment's zero bits to set that the budget still allows."""
    place = ((start + segments - 1) % SEGMENTS * SEGMENT_BITS).astype(np.uint64)
    own = (prints.view(np.uint64) >> place) & np.uint64((1 << SEGMENT_BITS) - 1)
    left = budget(segments) - spent
    some = slice(0, int(np.searchsorted(MARK_BITS, left.max(), side="right")) if len(left) else 0)
    row, mark = np.nonzero(((own[:, None] & MARKS[some]) == 0) & (MARK_BITS[some] <= left[:, None]))
    value = (own[row] | MARKS[mark]) + np.uint64(segments << SEGMENT_BITS)
    grown = mixed(bucket.view(np.uint64)[row] * np.uint64(0x9E3779B97F4A7C15) + value)
    return grown.view(np.int64), prints[row], start[row], (spent[row] + MARK_BITS[mark]).astype(np.int8)


def alike(prints: np.ndarray, others: np.ndarray | np.int64) -> np.ndarray:
    """Whether the fingerprints differ in at most ``DISTANCE`` bits."""
    return np.bitwise_count((prints ^ others).view(np.uint64)) <= DISTANCE  # signed numbers lose a bit


def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def first_chains(prints: DataFrame) -> DataFrame:
    """Chains of two segments from every start of every fingerprint."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = np.repeat(columns(batch)[0], SEGMENTS)
            start = np.resize(np.arange(SEGMENTS, dtype=np.int8), len(given))
            chains = start.astype(np.int64), given, start, np.zeros(len(given), dtype=np.int8)
            for segments in (1, 2):
                chains = longer_chains(*chains, segments)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, chains)), names=["bucket", "print", "start", "spent"])

    return prints.select("print").mapInArrow(build, CHAINS)


def next_chains(crowded: DataFrame, segments: int) -> DataFrame:
    """The chains of crowded buckets, one segment longer."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                chains = longer_chains(*columns(batch.slice(at, 4096)), segments)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, chains)), names=["bucket", "print", "start", "spent"])

    return crowded.mapInArrow(build, CHAINS)


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join different fingerprints into their groups: one of them and those it brings in."""
    waiting, reached = prints, []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        one = reached.pop()
        near = alike(waiting, one)
        if near.any():
            yield int(one), waiting[near]
            reached.extend(waiting[near])
            waiting = waiting[~near]


def compare_buckets(chains: DataFrame, most: int | None) -> DataFrame:
    """(a, b) links within each bucket; where start is not null, instead a chain of a crowded bucket.

    A bucket with more than ``most`` fingerprints is handed on chain by chain and never held
    as a whole. Without ``most`` every bucket is compared.
    """
    dealt = chains.repartition("bucket").sortWithinPartitions("bucket")
    schema = "a bigint, b bigint, start tinyint, spent tinyint, bucket bigint"
    types = [pa.int64(), pa.int64(), pa.int8(), pa.int8(), pa.int64()]

    def rows(*found) -> pa.RecordBatch:
        arrays = [pa.nulls(len(found[0]), t) if f is None else pa.array(f, t) for f, t in zip(found, types)]
        return pa.RecordBatch.from_arrays(arrays, names=["a", "b", "start", "spent", "bucket"])

    def settle(bucket: np.ndarray, prints: np.ndarray, start: np.ndarray, spent: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Whole buckets, in order."""
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        sizes = np.diff(edges)
        two = edges[:-1][sizes == 2]
        a, b = prints[two], prints[two + 1]
        near = alike(a, b)
        ones, others = [a[near]], [b[near]]
        for i in np.flatnonzero(sizes > 2):
            members = slice(edges[i], edges[i + 1])
            if most and sizes[i] > most:
                yield rows(prints[members], None, start[members], spent[members], bucket[members])
                continue
            for one, near in spanning_links(prints[members]):
                ones.append(np.full(len(near), one)), others.append(near)
        yield rows(np.concatenate(ones), np.concatenate(others), None, None, None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = None, None
        for batch in batches:
            bucket, prints, start, spent = columns(batch)
            if crowded is not None:  # the rest of a bucket that was handed on
                rest = int(np.searchsorted(bucket, crowded, side="right"))
                yield rows(prints[:rest], None, start[:rest], spent[:rest], bucket[:rest])
                bucket, prints, start, spent = (c[rest:] for c in (bucket, prints, start, spent))
                if not len(bucket):
                    continue
                crowded = None
            now = [bucket, prints, start, spent]
            if held is not None:
                now = [np.concatenate(pair) for pair in zip(held, now)]
            last = int(np.searchsorted(now[0], now[0][-1]))
            if last:
                yield from settle(*(c[:last] for c in now))
            held = [c[last:] for c in now]
            if most and len(held[0]) > most:
                crowded = held[0][0]
                yield rows(held[1], None, held[2], held[3], held[0])
                held = None
        if held is not None:
            yield from settle(*held)

    return dealt.mapInArrow(compare, schema)


def fingerprint_links(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between the different fingerprints in ``prints``, enough to connect every group."""
    chains, links = first_chains(prints), None
    for segments in range(2, SEGMENTS + 1):
        found = compare_buckets(chains, bucket if segments < SEGMENTS else None).checkpoint()
        some = found.where("start is null").select("a", "b")
        links = links.union(some) if links else some
        crowded = found.where("start is not null").select("bucket", F.col("a").alias("print"), "start", "spent")
        if segments == SEGMENTS or crowded.isEmpty():
            return links
        chains = next_chains(crowded, segments + 1)


def fingerprint_groups(docs: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """The fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that links of at most three differing bits
    reach, itself included. Texts without words have fingerprint 0 and are linked like any
    other. Each row is judged by its own text, repeated rows too; rows without a doc_id
    join groups, whose id is null only if no row of theirs has one.
    """
    work_root(docs.sparkSession)
    prints = document_prints(docs).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).checkpoint()
    groups = linked_groups(fingerprint_links(firsts, bucket)).withColumnRenamed("doc_id", "print")
    linked = firsts.join(groups, "print").checkpoint()
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints"))
    found = attach(linked.select("print", "component"), least, "component", "prints").drop("component")
    named = firsts.join(found, "print", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"), "rows")
    return attach(prints, named.checkpoint(), "print", "rows").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
