"""Short codes for vectors: product quantization with Orchard's search.

Components become integers, a vector is cut into equal parts, and each part is replaced
by the number of the nearest entry in its codebook. Codebooks start from the first vectors
and move to the means of the parts assigned to them. The nearest entry is found by
Orchard's search: each entry keeps the others sorted by distance; a part walks the list of
its best entry so far, jumps to the list of any better one, marks what it has met, and
stops at entries further away than twice its current distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.llm.hot_keys import attach
from matchguard.session import work_root

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Scaled components are held to this size either way, so that all sums are exact.
LARGEST = 1 << 24


@dataclass
class Codebook:
    """Entries of one part as integer rows, with each entry's others sorted by distance."""

    entries: np.ndarray

    def __post_init__(self):
        self.apart = ((self.entries[:, None] - self.entries[None]) ** 2).sum(axis=2)
        self.order = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, ties to the lower number, and their squared distance.

        All points walk at once; a step looks at one entry for each point still under way.
        """
        best = np.zeros(len(points), dtype=np.int64)
        away = ((points - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((len(points), len(self.entries)), dtype=bool)
        met[:, 0] = True
        under_way, step = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
        while len(under_way):
            own, at = best[under_way], step[under_way]
            entry = self.order[own, at]
            # Distances are squared: twice as far is four times as much. Equal ones may still tie.
            near = self.apart[own, entry] <= 4 * away[under_way]
            under_way, entry = under_way[near], entry[near]
            new = ~met[under_way, entry]
            asked, entry = under_way[new], entry[new]
            met[asked, entry] = True
            found = ((points[asked] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < away[asked]) | ((found == away[asked]) & (entry < best[asked]))
            step[under_way] += 1
            moved = asked[better]
            best[moved], away[moved], step[moved] = entry[better], found[better], 0
            under_way = under_way[step[under_way] < len(self.entries)]
        return best, away


def whole_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, label if there is one, vector) of the vectors with finite components only."""
    values = F.col(column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    return vectors.where(finite & (F.size(values) > 0)).select(
        F.col(key).alias("vec_id"), label.cast("string").alias("label"), values.alias("vector"))


def scaled(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def by_part(rows: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal consecutive parts, part by part."""
    return rows.reshape(len(rows), parts, -1).swapaxes(0, 1)


def sums_of_entries(vectors: DataFrame, codebooks: list[Codebook]) -> DataFrame:
    """(part, entry, place, total, members): sums of the components assigned to each entry."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, (book, points) in enumerate(zip(codebooks, by_part(scaled(batch.column(0)), len(codebooks)))):
                own, _ = book.nearest(points)
                total = np.zeros_like(book.entries)
                np.add.at(total, own, points)
                members = np.bincount(own, minlength=len(total))
                entry, place = np.nonzero(np.broadcast_to(members[:, None] > 0, total.shape))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place),
                     pa.array(total[entry, place]), pa.array(members[entry])],
                    names=["part", "entry", "place", "total", "members"])

    found = vectors.select("vector").mapInArrow(
        assign, "part bigint, entry bigint, place bigint, total bigint, members bigint")
    return found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """Codebooks of ``vectors`` (vec_id, vector), all of one length that ``parts`` divides.

    They start as the vectors with the smallest vec_ids, at most ``entries`` of them. In
    each round every part goes to its nearest entry and each entry becomes the mean of its
    parts, rounded down; entries without parts stay. Only sums reach the driver, one for
    each component of each entry.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = [Codebook(points.copy()) for points in by_part(scaled(first), parts)]
    for _ in range(rounds):
        moved = [book.entries.copy() for book in codebooks]
        for r in sums_of_entries(vectors, codebooks).collect():
            moved[r.part][r.entry, r.place] = r.total // r.members
        codebooks = [Codebook(points) for points in moved]
    return codebooks


def codebooks_digest(codebooks: list[Codebook]) -> str:
    """SHA-256 of all entries' components as decimal numbers, comma-joined: by part, entry and place."""
    return sha256(",".join(str(x) for book in codebooks for x in book.entries.ravel().tolist()).encode()).hexdigest()


def encode(vectors: DataFrame, codebooks: list[Codebook]) -> DataFrame:
    """(vec_id, label, code, error): the entry of each part as two hex digits, and the
    squared distances between parts and entries, summed."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [book.nearest(points) for book, points in
                     zip(codebooks, by_part(scaled(batch.column(2)), len(codebooks)))]
            codes = np.stack([own for own, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(away for _, away in found))], names=["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(
        code, "vec_id bigint, label string, code string, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The code of every vector: vec_id, code, error, label_error, codebooks_sha256.

    ``vectors`` has vec_id, embedding and perhaps label. Left out are vectors that are null
    or empty or hold null or non-finite components, and those of another length than most.
    A length that ``parts`` does not divide is an error. ``label_error`` is the error summed
    over all vectors with the same label; those without one count together. Repeated rows
    are each returned. An empty table gives no rows.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for a part, so there can be at most 256 entries")
    spark = vectors.sparkSession
    work_root(spark)
    kept = whole_vectors(vectors)
    common = kept.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    if common.dims % parts:
        raise ValueError(f"vectors of length {common.dims} cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == common.dims)
    codebooks = fit_codebooks(kept, parts, entries, rounds)
    codes = encode(kept, codebooks).checkpoint()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    return attach(codes, labels, "label", "rows").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
