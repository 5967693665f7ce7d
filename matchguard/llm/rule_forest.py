"""Quality rules: text statistics judged by an isolation forest.

Each document gets counts that quality rules are built on. Rates derived from them go
through a forest of random splits grown on documents known to be good: the sooner the
splits isolate a document, the less it resembles them. Labelled documents set the score
from which a document is rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from matchguard.llm.words import ngrams, text_bytes, word_hashes
from matchguard.operators.ranking import running_totals
from matchguard.session import work_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = b"!?;:=()[]{}@~^_\\/"
RATES = ("word_length", "symbols", "repeats", "capitals", "marks")
LATER_BYTES = bytes(range(0x80, 0xC0))  # those of a UTF-8 character after its first


def text_counts(content: bytes) -> tuple[int, ...]:
    """The counts of one text, as named in ``COUNTS``; all 0 for an empty one.

    n_dup_lines are lines with a word that equal an earlier line; n_repeat_words are words
    inside a three-word window that occurs twice or more, its first place included.
    """
    words = content.split()
    joined = b"".join(words)
    without = lambda marks: len(joined) - len(joined.translate(None, marks))
    lines = [line for line in content.split(b"\n") if line and not line.isspace()]
    windows = ngrams(word_hashes(words), 3)
    repeated = 0
    if len(windows) > 1:
        _, place, often = np.unique(windows, return_inverse=True, return_counts=True)
        again = often[place] > 1
        inside = np.zeros(len(words), dtype=bool)
        for i in range(3):
            inside[i:i + len(again)] |= again
        repeated = int(inside.sum())
    return (len(words), len(joined.translate(None, LATER_BYTES)), without(SYMBOLS), len(lines) - len(set(lines)), repeated,
            without(CAPITALS), without(MARKS))


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(contents: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(c) for c in contents], columns=list(COUNTS))


def rule_counts(text: str = "text") -> Column:
    """The text's counts as a struct; a null text counts as empty."""
    return _counts(text_bytes(text))


def breaks_base_rules(counts: pd.DataFrame | DataFrame) -> pd.Series | Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def rates(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on, as named in ``RATES``: shares that hold for short and long texts alike.

    Roots spread out the small shares, between which the rules have to tell.
    """
    c = dict(zip(COUNTS, counts.astype(float).T))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["word_chars"] / words), np.cbrt(c["n_symbols"] / words), np.sqrt(c["n_repeat_words"] / words),
        np.sqrt(c["n_capitals"] / chars), np.sqrt(c["n_marks"] / words),
    ])


def average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which random splits isolate one of n points."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


@dataclass
class RuleForest:
    """Trees as arrays: split feature (-1 in a leaf), cut, left child (right is the next), depth."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    sample: int
    threshold: float = 1.0

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1; about 0.5 is ordinary."""
        total = np.zeros(len(points))
        row = np.arange(len(points))
        for feature, cut, left, depth in self.trees:
            at = np.zeros(len(points), dtype=np.int64)
            while (inner := feature[at] >= 0).any():
                below = points[row, feature[at]] >= cut[at]
                at = np.where(inner, left[at] + below, at)
            total += depth[at]
        return 2 ** -(total / len(self.trees) / max(float(average_path(self.sample)), 1e-9))


def grow_forest(good: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, sample: int = 256,
                seed: int = 11) -> RuleForest:
    """Grow the trees on samples of good points, with cuts drawn over the whole box from ``low`` to ``high``.

    Cuts over the box, not over the sample's own range, also fall where only odd
    documents lie, so these are isolated early however many resemble each other.
    """
    rng = np.random.default_rng(seed)
    sample = min(sample, len(good))
    deepest = math.ceil(math.log2(max(sample, 2))) + 4
    grown = []
    for _ in range(trees):
        feature, cut, left, depth = [-1], [0.0], [0], [0.0]
        open_nodes = [(0, good[rng.choice(len(good), sample, replace=False)], low.copy(), high.copy(), 0)]
        while open_nodes:
            node, points, a, b, level = open_nodes.pop()
            wide = np.flatnonzero(b > a)
            if len(points) <= 1 or level == deepest or not len(wide):
                depth[node] = level + float(average_path(len(points)))
                continue
            f = int(rng.choice(wide))
            c = rng.uniform(a[f], b[f])
            feature[node], cut[node], left[node] = f, c, len(feature)
            for k in range(2):
                side = points[:, f] >= c if k else points[:, f] < c
                lower, upper = a.copy(), b.copy()
                (lower if k else upper)[f] = c
                open_nodes.append((len(feature), points[side], lower, upper, level + 1))
                feature.append(-1), cut.append(0.0), left.append(0), depth.append(0.0)
        grown.append(tuple(map(np.array, (feature, cut, left, depth))))
    return RuleForest(grown, sample)


def calibrated(scored: DataFrame, keep: float = 0.995) -> float:
    """The score above which documents go: the best split of all ``scored`` rows (score, good)
    that keeps at least the share ``keep`` of the good ones, set midway between neighbours."""
    good = F.col("good").cast("bigint")
    cuts = scored.groupBy("score").agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad")).checkpoint()
    total = cuts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.max("score").alias("highest")).first()
    if not total.good or not total.bad:
        return total.highest + 0.05 if total.highest is not None else 1.0
    kept, gone = F.col("cum_good") / total.good, 1 - F.col("cum_bad") / total.bad
    best = (running_totals(cuts, [], "score", ["good", "bad"]).where(kept >= keep)
            .orderBy((gone + kept).desc(), "score").first().score)
    above = cuts.where(F.col("score") > best).agg(F.min("score")).first()[0]
    return (best + (best if above is None else above)) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Text and label of at most ``most`` labelled documents, picked by a hash of the key.

    The picked labels are at most that many small rows, so they go to every executor and
    the texts stay where they are.
    """
    picked = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("label_id"), (F.col("quality") == 1).alias("good"))
              .orderBy(F.xxhash64("label_id"), "label_id", "good").limit(most))
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    return texts.join(F.broadcast(picked), F.col("text_id") == F.col("label_id")).select("label_id", "text", "good")


def labelled_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """label_id, good and the counts of every labelled document that passes the base rules.

    Texts are counted where they lie; only the numbers meet the labels.
    """
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").alias("label_id"), (F.col("quality") == 1).alias("good"))
    counted = docs.select(F.col("doc_id").alias("text_id"), rule_counts().alias("c"))
    work_root(docs.sparkSession)
    # Without the checkpoint the filter would move below the join and count every text again.
    found = counted.join(known, F.col("text_id") == F.col("label_id")).select("label_id", "good", "c.*").checkpoint()
    return found.where(~breaks_base_rules(found))


def fit_rule_forest(docs: DataFrame, labels: DataFrame, trees: int = 200, sample: int = 256,
                    keep: float = 0.995) -> RuleForest:
    """Fit on the counts of all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown). The range of the cuts and
    the score from which documents go follow from every labelled document. Each tree isolates
    ``sample`` good ones, as the method has it, so no more than all trees' together are
    gathered. Without a good labelled document the forest is empty and rejects nothing.
    """
    rows = labelled_counts(docs, labels)
    drawn = (rows.where("good").orderBy(F.xxhash64("label_id"), "label_id", *COUNTS).limit(trees * sample)
             .toPandas().sort_values(["label_id", *COUNTS]))
    if drawn.empty:
        return RuleForest([], 0)

    @F.pandas_udf(StructType([StructField(c, DoubleType()) for c in RATES]))
    def placed(counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(rates(counts.to_numpy()), columns=list(RATES))

    box = rows.select(placed(F.struct(*COUNTS)).alias("p")).select("p.*").agg(
        *[f(c) for f in (F.min, F.max) for c in RATES]).first()
    forest = grow_forest(rates(drawn[list(COUNTS)].to_numpy()), np.array(box[:len(RATES)]), np.array(box[len(RATES):]),
                         trees, sample)

    @F.pandas_udf(DoubleType())
    def anomaly(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(rates(counts.to_numpy())))

    forest.threshold = calibrated(rows.select(anomaly(F.struct(*COUNTS)).alias("score"), "good"), keep)
    return forest


def verdict(forest: RuleForest, text: str = "text") -> Column:
    """The text's counts, base_failed, kept and anomaly (0 to 1) as a struct, from one pass over the text."""
    fields = [StructField(c, LongType()) for c in COUNTS]
    result = StructType([*fields, StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
                         StructField("anomaly", DoubleType())])

    @F.pandas_udf(result)
    def judge(contents: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([text_counts(c) for c in contents], columns=list(COUNTS), dtype="int64")
        found["base_failed"] = breaks_base_rules(found)
        anomaly = forest.score(rates(found[list(COUNTS)].to_numpy())) if forest.trees and len(found) else 0.0
        found["kept"] = ~found["base_failed"] & (anomaly <= forest.threshold)
        found["anomaly"] = anomaly
        return found

    return judge(text_bytes(text))


def judge_documents(docs: DataFrame, forest: RuleForest) -> DataFrame:
    """doc_id, the counts and the verdict of every document; repeated rows stay repeated."""
    first = [c for c in COUNTS if c not in ("n_capitals", "n_marks")]
    return docs.select("doc_id", verdict(forest).alias("v")).select(
        "doc_id", *[f"v.{c}" for c in (*first, "base_failed", "kept", "anomaly", "n_capitals", "n_marks")])


def keep_good_documents(docs: DataFrame, forest: RuleForest) -> DataFrame:
    """The documents that pass the rules and the forest, with their columns as they are."""
    judged = docs.select(F.struct("*").alias("document"), verdict(forest).alias("v"))
    return judged.where("v.kept").select("document.*")
