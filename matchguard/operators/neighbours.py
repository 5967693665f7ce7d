"""Exact nearest neighbours by Euclidean distance, over cells of space.

Cells come from median splits of a bounded sample, each along the widest feature, so they
follow the rows' density and hold about the same number each. A row first finds its
neighbours in its own cell; only cells whose box lies within that distance are asked again.
Inside a cell the rows are split further in the same way, so compared pairs grow about as
the rows do while few features carry most of the distance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.session import work_root

#: Rows a cell should hold, and the most cells; both bound what the driver keeps and a task loads.
CELL_ROWS, MOST_CELLS = 20_000, 4096
SAMPLE = 50_000
#: Points that are compared with every row that reaches them.
CLOSE = 64


class Nearest:
    """The k nearest points found so far for each asked row: squared distances and ids, best first."""

    def __init__(self, asked: np.ndarray, ids: np.ndarray, k: int):
        self.asked, self.ids = asked, ids
        self.away = np.full((len(asked), k), np.inf)
        self.found = np.full((len(asked), k), np.iinfo(np.int64).max)
        self.compared = 0

    def compare(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        for some in np.array_split(rows, len(rows) * len(points) // 2_000_000 + 1):
            away = np.zeros((len(some), len(points)))
            for x, y in zip(self.asked[some].T, points.T):  # one sum order, so equal distances are equal
                away += (x[:, None] - y) ** 2
            away[self.ids[some][:, None] == ids] = np.inf
            away = np.hstack([self.away[some], away])
            found = np.hstack([self.found[some], np.broadcast_to(ids, (len(some), len(ids)))])
            best = np.lexsort((found, away), axis=1)[:, :self.away.shape[1]]
            self.away[some] = np.take_along_axis(away, best, axis=1)
            self.found[some] = np.take_along_axis(found, best, axis=1)
            self.compared += len(some) * len(points)

    def search(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        """Let ``rows`` meet every point that could be among their nearest."""
        if not len(rows) or not len(points):
            return
        spread = np.ptp(points, axis=0)
        feature = int(spread.argmax())
        if len(points) <= CLOSE or spread[feature] == 0:
            return self.compare(rows, points, ids)
        values = points[:, feature]
        cut = np.median(values)
        low = values <= cut if cut < values.max() else values < cut
        edges = values[low].max(), values[~low].min()
        below = self.asked[rows, feature] <= (edges[0] + edges[1]) / 2
        self.search(rows[below], points[low], ids[low])
        self.search(rows[~below], points[~low], ids[~low])
        for own, side, edge in ((below, ~low, edges[1]), (~below, low, edges[0])):
            gap = self.asked[rows[own], feature] - edge
            self.search(rows[own][gap * gap <= self.away[rows[own], -1]], points[side], ids[side])


def split_cells(points: np.ndarray, cells: int) -> list[tuple]:
    """Median splits (feature, cut, left, right) down to ``cells`` cells; below 0 is cell -1 - n."""
    nodes, count = [], 0

    def grow(rows: np.ndarray, cells: int) -> int:
        nonlocal count
        feature = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
        cut = np.median(rows[:, feature]) if len(rows) else 0.0
        low = rows[:, feature] <= cut
        if cells < 2 or low.all():
            count += 1
            return -count
        at = len(nodes)
        nodes.append(())
        nodes[at] = feature, cut, grow(rows[low], cells // 2), grow(rows[~low], cells - cells // 2)
        return at

    grow(points, cells)
    return nodes


def cell_of(nodes: list[tuple], points: np.ndarray) -> np.ndarray:
    found, waiting = np.zeros(len(points), dtype=np.int64), [(0, np.arange(len(points)))] if nodes else []
    while waiting:
        at, rows = waiting.pop()
        if at < 0:
            found[rows] = -1 - at
            continue
        feature, cut, left, right = nodes[at]
        low = points[rows, feature] <= cut
        waiting += [(left, rows[low]), (right, rows[~low])]
    return found


def nearest_neighbours(points: DataFrame, key: str, features: Sequence[str], k: int,
                       cell_rows: int = CELL_ROWS) -> DataFrame:
    """The k other rows nearest to each row: x, y (keys), distance. Ties go to the smaller key.

    ``key`` is a bigint that tells the rows apart; features are doubles without nulls.
    Fewer than k others are all returned.
    """
    spark, features = points.sparkSession, list(features)
    work_root(spark)
    given = points.select(F.col(key).alias("id"), *features)
    count = given.count()
    cells = min(MOST_CELLS, -(-count // cell_rows)) or 1
    sample = given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select(features).toPandas().to_numpy() if cells > 1 else np.zeros((0, 1))
    nodes = split_cells(sample, cells)

    @F.pandas_udf("bigint")
    def cell(values: pd.DataFrame) -> pd.Series:
        return pd.Series(cell_of(nodes, values.to_numpy()))

    dealt = given.withColumn("cell", cell(F.struct(*features))).checkpoint()
    state = ", ".join(["id bigint", *[f"`{f}` double" for f in features], "cell bigint", "away array<double>", "found array<bigint>"])

    def result(rows: pd.DataFrame, nearest: Nearest) -> pd.DataFrame:
        return rows.assign(away=list(nearest.away), found=list(nearest.found))

    def at_home(rows: pd.DataFrame) -> pd.DataFrame:
        values, ids = rows[features].to_numpy(), rows["id"].to_numpy()
        nearest = Nearest(values, ids, k)
        nearest.search(np.arange(len(rows)), values, ids)
        return result(rows, nearest)

    def abroad(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        nearest = Nearest(asked[features].to_numpy(), asked["id"].to_numpy(), k)
        nearest.away[:] = asked["reach"].to_numpy()[:, None]  # only what is as near as the home cell's last is wanted
        nearest.search(np.arange(len(asked)), rows[features].to_numpy(), rows["id"].to_numpy())
        return result(asked[["id", *features, "cell"]], nearest)

    home = dealt.groupBy("cell").applyInPandas(at_home, state).checkpoint()
    found = home
    if nodes:
        ends = [f(c).alias(f"{n}_{i}") for i, c in enumerate(features) for n, f in (("low", F.min), ("high", F.max))]
        boxes = dealt.groupBy("cell").agg(*ends).orderBy("cell").toPandas()
        numbers = boxes["cell"].to_numpy()
        low, high = (boxes[[f"{n}_{i}" for i in range(len(features))]].to_numpy() for n in ("low", "high"))

        @F.pandas_udf("array<bigint>")
        def others(rows: pd.DataFrame) -> pd.Series:
            reached = []
            for own, reach, x in zip(rows["cell"], rows["reach"], rows[features].to_numpy()):
                gap = np.maximum(np.maximum(low - x, x - high), 0)
                reached.append(numbers[((gap * gap).sum(axis=1) <= reach * (1 + 1e-9)) & (numbers != own)])
            return pd.Series(reached)

        reach = home.withColumn("reach", F.element_at("away", -1)).drop("away", "found")
        asked = reach.withColumn("cell", F.explode(others(F.struct("cell", "reach", *features))))
        found = home.select("id", "away", "found").union(
            asked.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInPandas(abroad, state).select("id", "away", "found"))
    pairs = (found.select(F.col("id").alias("x"), F.explode(F.arrays_zip("away", "found")).alias("p"))
             .select("x", F.col("p.found").alias("y"), F.sqrt("p.away").alias("distance"))
             .where((F.col("distance") < float("inf")) & (F.col("y") < np.iinfo(np.int64).max)))
    best = Window.partitionBy("x").orderBy("distance", "y")
    return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
