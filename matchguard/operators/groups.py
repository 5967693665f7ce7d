"""Connected groups of linked things, worked out in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.session import release_finished, work_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links every member's neighbours to the smallest of them: the larger ones, or all smaller ones."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("b < a")
    least = side.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    moved = (side.where("b > a") if larger else side).join(least, "a").select("b", "least")
    if not larger:
        moved = moved.union(least)
    return moved.where("b != least").select(
        F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, group_id) for everything that ``links`` (a, b) join; group_id is the group's smallest member.

    Ids may be of any type that sorts. Each round halves the way to the smallest member, so
    their number grows with the logarithm of a group's width. No links give no rows.
    """
    spark = links.sparkSession
    work_root(spark)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = _stars(_stars(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("member", "group_id").union(edges.select("b", "b").distinct())
        before = now
        release_finished(spark)
