"""Quality classifier: logistic regression on hashed word n-grams.

Words are cut into letter runs and mark runs, lower-cased with a sign for capitals; one-
and two-token n-grams are hashed into a fixed number of weights. The weights come from
follow-the-regularised-leader updates over labelled documents, one at a time; a score is
a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchguard.llm.rule_forest import labelled_sample
from matchguard.llm.words import MAX_WORDS, WordMemory, hash_bytes, map_rows, ngrams, text_bytes

BITS = 18
PARTS = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[^a-z0-9\x80-\xff]+")
AGAIN = np.frombuffer(hash_bytes(b"the same word again"), dtype="<u8")[0]


def word_parts(word: bytes) -> bytes:
    """Hashes of a word's tokens; words in capitals add a sign of their own, numbers are alike."""
    parts = [b"0" if p[:1].isdigit() else p for p in PARTS.findall(word.lower())]
    if len(word) > 1 and word.isupper():
        parts.append(b"A")
    return b"".join(map(hash_bytes, parts))


_parts = WordMemory(word_parts, 2 * MAX_WORDS)


def features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's n-grams among the weights, and their values (of length 1 together)."""
    tokens = np.frombuffer(b"".join(map(_parts.__getitem__, content.split())), dtype="<u8")
    pairs = ngrams(tokens, 2)
    pairs[tokens[1:] == tokens[:-1]] = AGAIN
    places, often = np.unique(np.concatenate([ngrams(tokens, 1), pairs]) >> np.uint64(64 - BITS), return_counts=True)
    values = often.astype(np.float64)
    return places.astype(np.int64), values / max(np.sqrt((values ** 2).sum()), 1e-12)


def score_text(weights: np.ndarray, content: bytes) -> float:
    """Probability of good quality; an empty text gets what the bias alone says."""
    places, values = features(content)
    margin = weights[-1] + weights[places] @ values
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 5, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after per-coordinate FTRL-proximal updates; the last one is the bias.

    Both classes weigh the same in sum, whatever their shares.
    """
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weight(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    ones = sum(y for _, _, y in examples)
    share = {1: len(examples) / (2 * max(ones, 1)), 0: len(examples) / (2 * max(len(examples) - ones, 1))}
    for _ in range(passes):
        for places, values, y in examples:
            at, x = np.append(places, size - 1), np.append(values, 1.0)
            w = weight(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - y) * share[y] * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weight(np.arange(size)).astype(np.float32)


def fit_quality_weights(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> np.ndarray:
    """Learn from at most ``most`` labelled documents, gathered as texts in one task.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown). Only the text is an
    input. Without labelled documents all weights are 0 and every score is one half.
    """
    chosen = (labelled_sample(docs, labels, most)
              .select(F.xxhash64("label_id").alias("turn"), text_bytes().alias("content"), "good")
              .repartition(1).sortWithinPartitions("turn", "content", "good"))

    def learn(rows: Iterator[tuple]) -> Iterator[tuple]:
        examples = [(*features(content), int(good)) for content, good in rows]
        if examples:
            yield (follow_the_leader(examples).tobytes(),)

    found = map_rows(chosen, {"content": "content", "good": "good"}, "weights binary", learn).collect()
    return np.frombuffer(found[0][0], dtype=np.float32) if found else np.zeros((1 << BITS) + 1, dtype=np.float32)


def quality_score(weights: np.ndarray, text: str = "text") -> Column:
    """The text's probability of good quality, from 0 to 1."""
    @F.pandas_udf("double")
    def score(contents: pd.Series) -> pd.Series:
        return pd.Series([score_text(weights, c) for c in contents], dtype=float)

    return score(text_bytes(text))


def keep_well_written(docs: DataFrame, weights: np.ndarray, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with their columns as they are."""
    return (docs.select(F.struct("*").alias("document"), quality_score(weights).alias("score"))
            .where(F.col("score") >= least).select("document.*"))
