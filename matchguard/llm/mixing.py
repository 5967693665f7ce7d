"""Mixing sources to target weights: rare sources repeat, common ones are thinned.

Words are summed per source; a source's share of the mix divided by what it holds is its
repetition rate. Each document then appears floor(rate) times, plus once more with a
probability equal to the rate's fraction. The draws are seeded by hashes and spread evenly
over a source's documents in order of size, so that even a small source with a few long
documents comes near its target. All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchguard.functions.columns import uniform

#: Documents of a source whose draws are spread together; larger sources have more such groups.
GROUP = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size and repetition rate of every source.

    ``sizes`` has columns ``source`` and ``size``. Sources in code point order (null last)
    take the weights in turn, repeating, and share the total size of all. A target stops
    at ``most`` times what its source holds; the excess goes to the others by weight
    until none is above. Returns mix_source, source_size, source_rows, target, rate, one row a source;
    a source without words has target and rate 0. No rows in, none out.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    held = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    # The sources that reach their ceilings first come first; each is held there as long
    # as an even share of what those before it leave would lift it above.
    first = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    onwards = F.sum("weight").over(first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = held.withColumn("full", F.col("ceiling") * onwards <= F.col("weight") * left)
    level = F.try_divide(
        F.first("total").over(everything)
        - F.sum(F.when(F.col("full"), F.col("ceiling")).otherwise(0.0)).over(everything),
        F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("full"), F.col("ceiling")).otherwise(F.least("ceiling", F.col("weight") * level))
    return (capped.withColumn("target", target)
            .select(F.col("source").alias("mix_source"), "source_size", "source_rows", "target",
                    F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")),
                               F.lit(0.0)).alias("rate")))


def with_copies(sizes: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Add its source's figures to every row, and ``copies``, how often the mix has it.

    ``sizes`` has doc_id, source and size. A row is drawn with exactly the probability of
    its rate's fraction. A group's rows share one seeded start and take their turns by
    size, so their sum strays by about one document. A rerun agrees.
    """
    joined = sizes.join(rates, sizes["source"].eqNullSafe(rates["mix_source"])).withColumn(
        "mix_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("source_rows") / GROUP)))
    turn = F.row_number().over(Window.partitionBy("mix_source", "mix_group").orderBy(
        F.col("size").desc(), F.xxhash64(F.lit(seed), "doc_id"), "doc_id"))
    whole = F.floor("rate")
    fraction = F.col("rate") - whole
    start = uniform(seed, "mix", "mix_source", "mix_group")
    extra = F.floor(start + turn * fraction) - F.floor(start + (turn - 1) * fraction)
    return joined.withColumn("copies", (whole + extra).cast("int")).drop("mix_source", "mix_group", "source_rows")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
                  seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's rate asks.

    Null texts hold no words and follow their source's rate; null sources are one source;
    rows that repeat a doc_id, source and size are drawn alike; columns stay as they are.
    """
    key = ["doc_id", "source", "size"]
    whole = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("document"))
    sizes = whole.select(*key)
    drawn = (with_copies(sizes.distinct(), source_rates(sizes, weights, most), seed).where("copies > 0")
             .select(*[F.col(k).alias(f"drawn_{k}") for k in key], "copies"))
    same = [whole[k].eqNullSafe(drawn[f"drawn_{k}"]) for k in key]
    return (whole.join(drawn, same[0] & same[1] & same[2])
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*"))
