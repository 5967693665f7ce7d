"""Joins that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are sent to every executor; any other key holds less than one in so many rows.
FREQUENT = 1000


def attach(rows: DataFrame, table: DataFrame, key: str, weight: str, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each key that occurs.

    ``weight`` is the table's column with the number of rows that have the key; it is not
    returned. The ``frequent`` keys with most rows are broadcast, so their rows stay where
    they are; the others meet their key in a shuffle. Null is a key like any other.
    """
    often = F.broadcast(table.orderBy(F.desc(weight), key).limit(frequent).drop(weight)
                        .withColumnRenamed(key, "key_of_table"))
    match = lambda other: rows[key].eqNullSafe(other["key_of_table"])
    rare = rows.join(often, match(often), "left_anti")
    all_keys = table.drop(weight).withColumnRenamed(key, "key_of_table")
    return (rows.join(often, match(often)).drop("key_of_table")
            .unionByName(rare.join(all_keys, rare[key].eqNullSafe(all_keys["key_of_table"])).drop("key_of_table")))
