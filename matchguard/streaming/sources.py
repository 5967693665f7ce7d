"""The landing folder of raw match files as a streaming source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchguard.schemas import MATCH_FILES
from matchguard.sources.tables import table_path


def match_file_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of match file rows (file_id, path, arrived_at, body) with a fixed schema.

    ``tables_dir/match_files.parquet`` may be a folder that new files land in, or a
    single file; each new file is one unit of arrival.
    """
    path = table_path(tables_dir, "match_files")
    reader = spark.readStream.schema(MATCH_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if ":" not in local.split("/")[0] and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
