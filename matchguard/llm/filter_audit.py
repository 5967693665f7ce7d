"""How quality filters interact: what each removes, alone, together and in every order.

Documents are reduced to the set of filters that they fail, and each part of the corpus to
the number of documents for each such set. From these follow, for all 32 coalitions of
filters, how many documents the coalition removes. The removal game's Hart-Mas-Colell
potential is worked out recursively over the coalitions; a filter's Shapley value is the
potential of all filters less the potential without that filter. What a filter removes as
a step of an order is the difference between two coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.llm.words import map_rows, text_bytes
from matchguard.session import work_root

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
CAPITALS = bytes(range(65, 91))
LATER_BYTES = bytes(range(0x80, 0xC0))  # those of a UTF-8 character after its first
MARKS = b"#$%&*|"

STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_filters(content: bytes) -> int:
    """The filters that a text fails by itself, as bits: A 1, B 2, C 4, D 8.

    A: under 50 words. B: distinct words are under 65% of words. C: capitals A-Z are over
    5% of characters. D: holds one of #$%&*|.
    """
    words = content.split()
    characters = len(content.translate(None, LATER_BYTES))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * (len(content) - len(content.translate(None, CAPITALS))) > 5 * characters) << 2
            | (len(content) != len(content.translate(None, MARKS))) << 3)


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): documents of each part by the set of filters they fail.

    The fifth filter, E (bit 16), fails documents whose text a document with a smaller
    doc_id has too. Copies are counted before they meet, so no text gathers its copies.
    """
    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, part, content in rows:
            yield doc_id, part, blake2b(content, digest_size=16).digest(), failed_filters(content)

    judged = map_rows(docs, {"doc_id": "doc_id", "part": F.coalesce(F.col("source").cast("string"), F.lit("")),
                             "content": text_bytes()}, "doc_id bigint, part string, print binary, fails int",
                      judge).checkpoint()
    marks = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    told = (judged.join(marks, F.col("doc_id") == F.col("label_id"), "left")
            .groupBy("print", "doc_id", "part", "fails")
            .agg(F.count("*").alias("documents"), F.count("good").alias("good"), F.count("toxic").alias("toxic")))
    firsts = judged.groupBy(F.col("print").alias("first_print")).agg(F.min("doc_id").alias("first_id"))
    copies = told.join(firsts, (F.col("print") == F.col("first_print")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    fails = F.when(F.col("first_print").isNull(), F.col("fails") + 16).otherwise(F.col("fails"))
    return copies.groupBy("part", fails.alias("fails")).agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def removed_by_coalition(patterns: list[tuple[int, int]]) -> list[int]:
    """For every coalition the documents that fail one of its filters, from (fails, documents)."""
    return [sum(n for fails, n in patterns if fails & coalition) for coalition in range(ALL + 1)]


def potentials(worth: list[int]) -> list[int]:
    """Hart-Mas-Colell potential of every coalition of n filters, times n! to keep it whole.

    The potential is (worth + sum of the potentials with one filter less) / n.
    """
    found = [0]
    for coalition in range(1, len(worth)):
        less = [coalition & ~(1 << i) for i in range(len(FILTERS)) if coalition >> i & 1]
        found.append(factorial(len(less) - 1) * worth[coalition] + sum(found[c] for c in less))
    return found


def audit_part(part: str, documents: int, patterns: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
    """All steps of all orders for one part, from its (fails, documents, good, toxic)."""
    removed, good, toxic = (removed_by_coalition([(p[0], p[i]) for p in patterns]) for i in (1, 2, 3))
    potential = potentials(removed)
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = removed[after] - removed[before]
            yield (part, name, step, documents - removed[after], gone, removed[1 << i] - gone,
                   removed[ALL] - removed[ALL & ~(1 << i)], good[after] - good[before], toxic[after] - toxic[before],
                   potential[ALL] - len(FILTERS) * potential[ALL & ~(1 << i)])
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (source), order of the five filters and step.

    Columns: part (empty for a null source), filter_order, step (from 1), then documents of
    the part: kept after the step, removed by it, redundant (failing its filter but removed
    earlier), unique_fails (failing only its filter), good_lost and toxic_lost (removed here
    with that label), shapley (removed by its filter, summed over all 120 orders).

    A null text is an empty one. Rows that repeat a doc_id are each counted and are no
    copies of each other; rows without a doc_id come after all others. A label counts once
    however often it is repeated. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    parts = failure_patterns(docs, labels).groupBy("part").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.array("fails", "documents", "good", "toxic")).alias("patterns"))
    return map_rows(parts, {c: c for c in parts.columns}, STEPS, lambda rows: (step for row in rows for step in audit_part(*row)))
