"""SMOTE: synthetic minority rows interpolated between a minority row and one of its
k nearest minority neighbours (Euclidean distance over the features as given).

Neighbours are found exactly, without comparing all pairs, and without letting copies
of one row multiply the work:

* Rows with identical features collapse to one *vector* with a multiplicity, so a group
  of copies (however large) is one point. A row's nearest rows are first its own
  copies (distance 0), then the rows of the nearest other vectors, each vector counting
  as many rows as it has copies.
* Vectors are compared inside cells of space, and with further cells only where these come
  near enough (``neighbours``).
* The number of synthetic rows is exact too: parents are ranked in a hashed order and
  the remainder goes to the first ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.config import DEFAULT_SEED
from matchguard.functions.columns import uniform
from matchguard.operators.neighbours import nearest_neighbours
from matchguard.operators.sampling import class_counts, hash_rank


def nearest_vectors(vectors: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Exact k nearest rows of every vector, as neighbour slots.

    ``vectors`` has one row per distinct feature vector: ``vid``, the features and ``m``
    (how many rows share it). A vector's k nearest rows fill slots 0..k-1: first its own
    other copies, then the copies of other vectors by increasing distance.

    Columns: x_vid, lo, hi (the slots [lo, hi) a neighbour vector fills), y_vid and the
    neighbour's features as y_<feature>. Own copies are not listed (they fill the slots
    below ``x_m - 1``).
    """
    near = nearest_neighbours(vectors, "vid", features, k).withColumnsRenamed({"x": "x_vid", "y": "y_vid"})
    near = (near.join(vectors.select(F.col("vid").alias("x_vid"), F.col("m").alias("x_m")), "x_vid")
            .join(vectors.select(*[F.col(c).alias(f"y_{c}") for c in ["vid", "m", *features]]), "y_vid"))
    nearer = Window.partitionBy("x_vid").orderBy("distance", "y_vid").rowsBetween(Window.unboundedPreceding, -1)
    slots = near.withColumn("lo", F.coalesce(F.sum("y_m").over(nearer), F.lit(0)) + F.col("x_m") - 1).where(F.col("lo") < k)
    return slots.select("x_vid", "lo", F.least(F.col("lo") + F.col("y_m"), F.lit(k)).alias("hi"),
                        "y_vid", *[f"y_{f}" for f in features])


def smote(train: DataFrame, features: Sequence[str], keys: Sequence[str] = ("record_id", "pos"),
          label: str = "banned", k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``majority - minority`` synthetic minority rows; none if the minority is not
    smaller or has fewer than 2 rows.

    Columns: parent_<key>..., neighbor_<key>..., the features (double) and the label 1.
    """
    keys, features = list(keys), list(features)
    n0, n1 = class_counts(train, label)
    minority = train.where(F.col(label) == 1).select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    if n1 >= n0 or n1 < 2:
        return minority.where(F.lit(False)).select(
            *[F.col(c).alias(f"parent_{c}") for c in keys], *[F.col(c).alias(f"neighbor_{c}") for c in keys],
            *features, F.lit(1).cast("int").alias(label))
    k = min(k, n1 - 1)
    base, extra = divmod(n0 - n1, n1)

    key = F.struct(*[F.col(c) for c in keys])
    vectors = (minority.groupBy(*features)
               .agg(F.count("*").alias("m"), F.min(key).alias("first"), F.max(key).alias("last"))
               .withColumn("vid", F.xxhash64(*[F.col(f) for f in features], F.col("first"))))
    slots = nearest_vectors(vectors.select("vid", "m", *features), features, k)

    members = minority.join(vectors, features, "inner")
    ranked = hash_rank(members, keys, seed, "smote-parent")
    children = F.lit(base) + F.when(F.col("_rank") < F.lit(extra), 1).otherwise(0)
    kids = (ranked.withColumn("_c", children).where(F.col("_c") > 0)
            .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_c") - 1))))
    kids = kids.withColumns({
        "_slot": F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-neighbour"), *[F.col(c) for c in keys],
                                   F.col("_j")), F.lit(k)),
        "_u": uniform(seed, "smote-gap", *[F.col(c) for c in keys], F.col("_j")),
    })
    own = F.col("_slot") < F.col("m") - 1

    # A slot below m - 1 is one of the row's own copies: report another copy's key.
    copy_key = F.when(key == F.col("first"), F.col("last")).otherwise(F.col("first"))
    from_copies = kids.where(own).select(
        *[F.col(c).alias(f"parent_{c}") for c in keys],
        *[copy_key[c].alias(f"neighbor_{c}") for c in keys],
        *features)

    others = kids.where(~own).join(slots.withColumnRenamed("x_vid", "vid"), "vid", "inner").where(
        (F.col("lo") <= F.col("_slot")) & (F.col("_slot") < F.col("hi")))
    neighbour_rows = vectors.select(F.col("vid").alias("y_vid"), F.col("first").alias("_nb"))
    from_others = others.join(neighbour_rows, "y_vid", "inner").select(
        *[F.col(c).alias(f"parent_{c}") for c in keys],
        *[F.col("_nb")[c].alias(f"neighbor_{c}") for c in keys],
        *[(F.col(f) + F.col("_u") * (F.col(f"y_{f}") - F.col(f))).alias(f) for f in features])
    return from_copies.unionByName(from_others).withColumn(label, F.lit(1).cast("int"))
