"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then goes down to its leaf. A query
walks the tree best bin first: a priority queue holds the branches it has passed, nearest
centre on top, and leaves are taken from it until enough are visited. How many that takes
is calibrated: some queries are answered exactly, and visits widen until the leaves in
reach hold the wanted share of their true neighbours.

The branches of the root are regions. A query travels once to each region where it visits
leaves, with the list of these leaves, and is compared with the region's vectors in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchguard.llm.words import map_rows
from matchguard.session import work_root

BRANCHES = 16
LEAF_SAMPLE = 48
#: Vectors and queries that are compared at once.
BLOCK, QUERY_BLOCK = 4096, 512


def packed_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, dims, vector as little-endian doubles) of the vectors that can be compared.

    Left out are nulls, zero vectors and those with null or non-finite components.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims, held = [], [], []
            flat = batch.column(1)
            starts = flat.offsets.to_numpy()
            values = flat.values.to_numpy(zero_copy_only=False).astype("<f8")
            for i, vec_id in enumerate(batch.column(0).to_pylist()):
                own = values[starts[i]:starts[i + 1]]
                if flat[i].is_valid and vec_id is not None and len(own) and np.isfinite(own).all() and own.any():
                    ids.append(vec_id), dims.append(len(own)), held.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(dims, pa.int32()),
                                              pa.array(held, pa.binary())], names=["vec_id", "dims", "vector"])

    return vectors.select(F.col(key).cast("bigint"), F.col(column).cast("array<double>")).mapInArrow(
        pack, "vec_id bigint, dims int, vector binary")


def matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps extremes finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres of length 1 and each point's centre; centres that lose all points go."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        used = np.sqrt((sums ** 2).sum(axis=1)) > 1e-12
        centres = unit(sums[used])
    return centres, (points @ centres.T).argmax(axis=1)


@dataclass
class Tree:
    """Inner nodes as (centres, children); a child below 0 is leaf -1 - child."""

    nodes: list[tuple[np.ndarray, list[int]]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        if len(points) > LEAF_SAMPLE:
            centres, own = k_means(points, BRANCHES, rng)
            if np.bincount(own).max() < len(points):
                at = len(self.nodes)
                self.nodes.append((centres, []))
                self.nodes[at] = (centres, [self.grow(points[own == i], rng) for i in range(len(centres))])
                return at
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf at the end of each point's nearest centres."""
        found = np.zeros(len(points), dtype=np.int64)
        waiting = [(0, np.arange(len(points)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            centres, children = self.nodes[node]
            own = (points[rows] @ centres.T).argmax(axis=1)
            for i, child in enumerate(children):
                if len(mine := rows[own == i]):
                    if child < 0:
                        found[mine] = -1 - child
                    else:
                        waiting.append((child, mine))
        return found

    def regions(self) -> np.ndarray:
        """For each leaf the first branch that leads to it."""
        found = np.zeros(max(self.leaves, 1), dtype=np.int64)
        waiting = [(child, i) for i, child in enumerate(self.nodes[0][1])] if self.nodes else []
        while waiting:
            at, region = waiting.pop()
            if at < 0:
                found[-1 - at] = region
            else:
                waiting += [(child, region) for child in self.nodes[at][1]]
        return found

    def best_first(self, point: np.ndarray, visits: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves from a queue of branches, nearest centre first.

        ``held`` has the number of vectors in each leaf; more leaves follow until they hold ``least``.
        """
        if not self.nodes:
            return [0]
        queue, found, seen = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or seen < least):
            _, at = heapq.heappop(queue)
            if at < 0:
                found.append(-1 - at)
                seen += held.get(-1 - at, 0) if held else 0
                continue
            centres, children = self.nodes[at]
            for away, child in zip((-(centres @ point)).tolist(), children):
                heapq.heappush(queue, (away, child))
        return found


def fit_tree(packed: DataFrame, most: int = 20_000, seed: int = 3) -> Tree:
    """A tree over at most ``most`` vectors, picked by a hash of their ids."""
    rows = (packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most)
            .select("vector").toPandas()["vector"].tolist())
    tree = Tree()
    tree.grow(unit(matrix(rows)), np.random.default_rng(seed))
    return tree


def blocks(placed: DataFrame, size: int, mark: str) -> DataFrame:
    """(region, ids, vectors, marks): the rows (region, part, mark, vec_id, vector) of a region in
    blocks of at most ``size``, ordered by ``mark``, a binary column of one length."""
    dealt = placed.repartition("region", "part").sortWithinPartitions("region", "part", mark, "vec_id")

    def gather(rows: Iterator[tuple]) -> Iterator[tuple]:
        for region, own in groupby(rows, key=lambda row: row[0]):
            for some in batched(own, size):
                _, ids, vectors, marks = zip(*some)
                yield region, np.array(ids, dtype="<i8").tobytes(), b"".join(vectors), b"".join(marks)

    return map_rows(dealt, {c: c for c in ("region", "vec_id", "vector", mark)},
                    "region int, ids binary, vectors binary, marks binary", gather)


def leaf_sizes(index: DataFrame) -> dict[int, int]:
    """How many different vec_ids each leaf of the index holds."""
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, leaves in rows:
            pairs = np.unique(np.stack([np.frombuffer(leaves, dtype="<i4"), np.frombuffer(ids, dtype="<i8")]), axis=1)
            yield from zip(*(x.tolist() for x in np.unique(pairs[0], return_counts=True)))

    counted = map_rows(index, {c: c for c in ("ids", "marks")}, "leaf bigint, n bigint", count)
    return {leaf: n for leaf, n in counted.groupBy("leaf").sum("n").collect()}


def nearest_in_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): each query's k nearest within every pair of a query block and a vector block.

    ``wanted`` has a bit for each leaf and query: only vectors of these leaves count.
    """
    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for query_ids, queries, wanted, ids, vectors, leaves in rows:
            query_ids, ids = np.frombuffer(query_ids, dtype="<i8"), np.frombuffer(ids, dtype="<i8")
            asked = unit(np.frombuffer(queries, dtype="<f8").reshape(len(query_ids), -1))
            given = unit(np.frombuffer(vectors, dtype="<f8").reshape(len(ids), -1))
            wanted = np.unpackbits(np.frombuffer(wanted, dtype=np.uint8).reshape(len(query_ids), -1), axis=1).astype(bool)
            leaves = np.frombuffer(leaves, dtype="<i4")
            for some in np.array_split(np.arange(len(query_ids)), -(-len(query_ids) // 32)):
                rough = asked[some] @ given.T
                rough[~wanted[some][:, leaves] | (query_ids[some, None] == ids)] = -np.inf
                last = np.partition(rough, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0), None]
                query, near = np.nonzero((rough >= last - 1e-9) & (rough > -2))
                # The same sum for equal vectors wherever they lie, so that ties are ties.
                exact = (given[near] * asked[some][query]).sum(axis=1)
                order = np.lexsort((ids[near], -exact, query))
                order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
                yield from zip(query_ids[some][query[order]].tolist(), ids[near[order]].tolist(), exact[order].tolist())

    return map_rows(pairs, {c: c for c in ("query_ids", "queries", "wanted", "ids", "vectors", "marks")},
                    "query_id bigint, vec_id bigint, score double", compare)


def top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank, ties to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.98,
                       calibration: int = 64) -> DataFrame:
    """The k vectors nearest to each query by cosine: query_id, rank (from 1), vec_id, score.

    Both frames have vec_id and embedding; a query is not its own neighbour. Every vector
    is indexed. Vectors that cannot be compared (null, zero, with null or non-finite
    components, or of another length than most) take no part. ``calibration`` queries
    set how many leaves are visited, so that they reach the wanted ``recall``; a query whose
    leaves hold too few vectors for k neighbours visits more.
    """
    spark = vectors.sparkSession
    work_root(spark)
    packed = packed_vectors(vectors)
    common = packed.groupBy("dims").count().orderBy(F.col("count").desc(), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    packed = packed.where(F.col("dims") == common.dims)
    tree = fit_tree(packed)
    region_of = tree.regions()

    def place(rows: Iterator[tuple]) -> Iterator[tuple]:
        while batch := [row for _, row in zip(range(4096), rows)]:
            leaves = tree.leaf_of(unit(matrix([v for _, v in batch])))
            yield from ((region, mark.tobytes(), *row) for region, mark, row in
                        zip(region_of[leaves].tolist(), leaves.astype("<i4"), batch))

    placed = map_rows(packed, {c: c for c in ("vec_id", "vector")}, "region int, leaf binary, vec_id bigint, vector binary", place)
    # A region with very many vectors is dealt out in parts.
    sizes = placed.groupBy("region").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("parts"))
    index = blocks(placed.join(F.broadcast(sizes), "region").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")),
                   BLOCK, "leaf").checkpoint()

    asked = packed_vectors(queries).where(F.col("dims") == common.dims)
    trial = asked.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(calibration).collect()
    if not trial:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    ids, given = np.array([r.vec_id for r in trial], dtype="<i8").tobytes(), b"".join(r.vector for r in trial)
    everywhere = np.packbits(np.ones((len(trial), tree.leaves), dtype=bool), axis=1).tobytes()
    exact = top(nearest_in_blocks(index.select(F.lit(ids).alias("query_ids"), F.lit(given).alias("queries"),
                                               F.lit(everywhere).alias("wanted"), "ids", "vectors", "marks"), k), k)
    near = exact.join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    order = {r.vec_id: {leaf: n for n, leaf in enumerate(tree.best_first(unit(matrix([r.vector]))[0], tree.leaves), 1)}
             for r in trial}
    needed = sorted(order[r.query_id][int.from_bytes(r.leaf, "little")] for r in near) or [1]
    visits = needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]
    held = leaf_sizes(index)

    def route(rows: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, vector in rows:
            leaves = tree.best_first(unit(matrix([vector]))[0], visits, held, k + 1)
            wanted = np.zeros(tree.leaves, dtype=bool)
            wanted[leaves] = True
            yield from ((region, np.packbits(wanted).tobytes(), vec_id, vector) for region in set(region_of[leaves].tolist()))

    routed = map_rows(asked, {c: c for c in ("vec_id", "vector")}, "region int, wanted binary, vec_id bigint, vector binary", route)
    spread = routed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(8)))
    groups = blocks(spread, QUERY_BLOCK, "wanted").select(
        "region", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("marks").alias("wanted"))
    return top(nearest_in_blocks(groups.join(index, "region"), k), k).select("query_id", "rank", "vec_id", "score")
