"""Exact histogram of encoded document lengths and what it says about context limits."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchguard.llm.packing import word_ids
from matchguard.llm.words import map_rows, text_bytes


def encoded_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``length`` in token ids of every document's text; 0 for a null or empty one."""
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        memory = word_ids(tokenizer_path)
        for (content,) in rows:
            yield (len(b"".join(map(memory.__getitem__, content.split()))) // 4,)

    return map_rows(docs, {"content": text_bytes()}, "length bigint", count)


def context_limits(lengths: DataFrame) -> DataFrame:
    """One row for every length that occurs, read as a context limit.

    Documents are first added up by length, so what is left has at most as many rows as
    the longest document has tokens; sums from each length upwards then answer:
    n_documents and n_tokens of exactly this length, documents_above and tokens_above the
    limit, tokens_cut if longer texts are cut at the limit, tokens_kept after that cut,
    and quantile, the share of documents that fit. An empty table gives no rows.
    """
    histogram = (lengths.groupBy("length").agg(F.count("*").alias("n_documents"))
                 .withColumn("n_tokens", F.col("length") * F.col("n_documents")))
    longer = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = lambda c: F.sum(c).over(everything)
    return (histogram
            .withColumn("documents_above", F.coalesce(F.sum("n_documents").over(longer), F.lit(0)))
            .withColumn("tokens_above", F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)))
            .withColumn("tokens_cut", F.col("tokens_above") - F.col("length") * F.col("documents_above"))
            .withColumn("tokens_kept", total("n_tokens") - F.col("tokens_cut"))
            .withColumn("quantile", 1 - F.col("documents_above") / total("n_documents"))
            .withColumnRenamed("length", "context_limit"))
