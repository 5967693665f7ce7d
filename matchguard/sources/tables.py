"""Reading the input tables with explicit schemas.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a folder of
files). Declaring the schema keeps reads free of inference and lets the scan prune
nested fields that no job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchguard.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
