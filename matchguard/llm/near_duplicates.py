"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. In each of several independent trees
documents walk down by selected minwise tokens: two documents share a node as often as
their sets are alike. Nodes of bounded size compare their full sets exhaustively; larger
nodes branch on further tokens. What is still large at the last level is compared in
blocks, every document outside the node's main group against the whole node.

Sets that are equal count as one document from the start, and nodes whose documents are
all known to belong together are left, so large groups of copies cost no more than their
size. Links are confirmed on full sets; groups are the links' connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.llm.words import map_rows, ngrams, text_bytes, word_hashes
from matchguard.operators.groups import connected_groups
from matchguard.session import release_finished, work_root

SHINGLE = 5
LEAST_PERCENT = 75
#: Independent trees; a tree starts on two selected tokens, so a pair that is just alike
#: enough misses every small node with a chance of (1 - 0.75 ** 2) ** 14, about 1 in 100,000.
TREES = 14
START = 2
#: Minwise tokens kept for each document: those that trees start on, then those for branching.
TOKENS = TREES * START + 20
#: Documents that a node may have to be compared exhaustively.
NODE = 1024
#: Levels of nodes before those still large are compared in blocks.
LEVELS = 2
SALTS = np.random.default_rng(5).integers(1, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1)


def shingle_set(content: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text is one shingle."""
    hashes = word_hashes(content.lower().split())
    if not len(hashes):
        return hashes
    found = np.sort(ngrams(hashes, min(size, len(hashes))))
    return found[np.append(True, found[1:] != found[:-1])]


def minwise(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders the set's first shingle, as 32 bits."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    found = np.full(TOKENS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), 1024):
        turned = low[None, start:start + 1024] ^ SALTS[:, None]
        turned *= np.uint32(0x9E3779B1)
        turned ^= turned >> np.uint32(15)
        turned *= SALTS[:, None]
        np.minimum(found, turned.min(axis=1), out=found)
    return found


def set_print(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.astype("<u8").tobytes(), digest_size=16).digest()


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, print (equal for equal sets, null for empty ones) and minwise tokens."""
    def build(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content in rows:
            shingles = shingle_set(content)
            if not len(shingles):
                yield doc_id, 0, None, None
            else:
                yield doc_id, len(shingles), set_print(shingles), minwise(shingles).view(np.int32).tolist()

    return map_rows(docs, {"doc_id": "doc_id", "content": text_bytes()},
                    "doc_id bigint, n_shingles bigint, print binary, tokens array<int>", build)


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, print, shingles) of the documents whose doc_id is in ``wanted``, one row for each set.

    Here 32 bits of each shingle's hash do: two sets rarely share one by chance, and then only one.
    """
    def build(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content in rows:
            shingles = shingle_set(content)
            yield doc_id, set_print(shingles), (shingles >> np.uint64(32)).astype("<u4").tobytes()

    return map_rows(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"),
                    {"doc_id": "doc_id", "content": text_bytes()}, "doc_id bigint, print binary, shingles binary",
                    build).dropDuplicates(["doc_id", "print"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the sets share, from products of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(new) - 1
    common = (np.bincount(column) > 1)[column]  # an element that one set has alone is shared by none
    owner, column = owner[common], np.cumsum(new[common]) - 1
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        at = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[at], column[at] - start] = 1
        shared += has @ has.T
    return shared


def links_of_node(ids: list[int], sets: list[np.ndarray], main: list[bool]) -> Iterator[tuple[int, int]]:
    """Links that join the node's documents into groups, one for each document that is reached.

    Documents that are marked ``main`` are known to belong together and need none.
    """
    if len(ids) < 2:
        return
    sizes = np.array([len(s) for s in sets])
    shared = overlaps(sets)
    alike = 100 * shared >= LEAST_PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    known, waiting = np.array(main), np.ones(len(ids), dtype=bool)
    for start in range(len(ids)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            i = reached.pop()
            if known[i]:
                reached += np.flatnonzero(known & waiting).tolist()
                waiting &= ~known
            near = np.flatnonzero(alike[i] & waiting).tolist()
            waiting[near] = False
            reached += near
            yield from ((min(ids[i], ids[j]), max(ids[i], ids[j])) for j in near)


def compare_nodes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) inside every node of ``members`` (node, doc_id, main), on full sets."""
    full = members.join(sets.select("doc_id", "shingles"), "doc_id")
    dealt = full.repartition("node").sortWithinPartitions("node", "doc_id")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        node, ids, held, main = None, [], [], []
        for at, doc_id, shingles, known in rows:
            if at != node:
                yield from links_of_node(ids, held, main)
                node, ids, held, main = at, [], [], []
            ids.append(doc_id), held.append(np.frombuffer(shingles, dtype="<u4")), main.append(known)
        yield from links_of_node(ids, held, main)

    return map_rows(dealt, {c: c for c in ("node", "doc_id", "shingles", "main")}, "a bigint, b bigint",
                    compare).distinct()


def start_nodes(sets: DataFrame) -> DataFrame:
    """(doc_id, node) for the first node of each tree."""
    first = F.array(*[F.xxhash64(F.lit(t), *[F.col("tokens")[t * START + i] for i in range(START)])
                      for t in range(TREES)])
    return sets.select("doc_id", F.explode(first).alias("node"))


def branches(members: DataFrame, tokens: DataFrame, level: int) -> DataFrame:
    """Each node's documents move on by two tokens that the node selects."""
    spare = TOKENS - TREES * START
    step = [F.xxhash64("node", F.lit(level), F.lit(i)) for i in range(2)]
    token = lambda s: F.element_at("tokens", (F.pmod(s, F.lit(spare)) + F.lit(TREES * START + 1)).cast("int"))
    return members.join(tokens, "doc_id").select("doc_id", F.explode(F.array(
        *[F.xxhash64("node", s, token(s)) for s in step])).alias("node"))


def blocks_of_large(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Large nodes in blocks: all outside the node's main group meet the whole node.

    Both sides are cut into parts of bounded size, and each pair of parts is a node.
    """
    known = members.select("node", "doc_id").join(groups, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    largest = (known.groupBy("node", "component").count()
               .groupBy("node").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                    F.sum("count").alias("all"), F.max("count").alias("most")))
    parts = lambda n: F.ceil(n / (NODE // 2)).cast("int")
    sized = (known.join(largest, "node").where("all > most")
             .withColumn("main", F.col("component") == F.col("largest"))
             .withColumn("few", parts(F.col("all") - F.col("most"))).withColumn("many", parts(F.col("all"))))
    spot = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    pair = lambda few, many: F.struct(few.alias("few"), many.alias("many"))
    asked = F.when(~F.col("main"), F.transform(F.sequence(F.lit(0), F.col("many") - 1),
                                               lambda i: pair(spot(F.col("few")), i)))
    given = F.transform(F.sequence(F.lit(0), F.col("few") - 1), lambda i: pair(i, spot(F.col("many"))))
    met = F.array_distinct(F.concat(F.coalesce(asked, F.filter(given, lambda _: F.lit(False))), given))
    return (sized.select("node", "doc_id", "main", F.explode(met).alias("met"))
            .select(F.xxhash64("node", "met.few", "met.many").alias("node"), "doc_id", "main"))


def linked_groups(links: DataFrame) -> DataFrame:
    """(doc_id, component) for every linked document; component is the smallest id it reaches."""
    return connected_groups(links).toDF("doc_id", "component")


def first_meetings(large: DataFrame) -> DataFrame:
    """Large nodes (node, doc_id, size) dealt out in parts of bounded size, with one document in every part.

    Comparing these joins the members of a group of copies early on.
    """
    parts = F.ceil(F.col("size") / (NODE // 2)).cast("int")
    shared = (large.groupBy("node").agg(F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("least"),
                                        F.first("size").alias("size"))
              .select("node", F.col("least.doc_id").alias("doc_id"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    dealt = large.select("node", "doc_id", F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"))
    return shared.union(dealt).distinct().select(F.xxhash64("node", "part").alias("node"), "doc_id",
                                                 F.lit(False).alias("main"))


def unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes whose documents are not yet all known to belong together."""
    known = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    nodes = known.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(nodes.where("low < high").select("node"), "node", "left_semi")


def node_sizes(members: DataFrame) -> DataFrame:
    """(node, size) of nodes with two documents or more.

    Trees often bring the same few documents together; of small nodes with the same
    documents one is left, since comparing them again tells nothing new.
    """
    content = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("mark"),
               F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    nodes = members.groupBy("node").agg(*content).where("size > 1")
    return (nodes.withColumn("own", F.when(F.col("size") > NODE, F.col("node")))
            .groupBy("size", "mark", "low", "high", "own").agg(F.min("node").alias("node")).select("node", "size"))


def similarity_links(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links between documents with different sets, enough to connect every group.

    ``firsts`` has doc_id and tokens of one document for each distinct set; only these are compared.
    """
    members, links, sets, groups = start_nodes(firsts), None, None, None
    for level in range(LEVELS):
        sized = members.join(node_sizes(members), "node").checkpoint()
        if sets is None:  # few documents share a node with another; only their full sets travel on
            sets = full_sets(docs, sized.select("doc_id").distinct()).checkpoint()
        small = sized.where(F.col("size") <= NODE).select("node", "doc_id", F.lit(False).alias("main"))
        found = compare_nodes(small, sets)
        links = (links.union(found).distinct() if links else found).checkpoint()
        large = sized.where(F.col("size") > NODE)
        if large.isEmpty():
            return links
        if groups is None:
            links = links.union(compare_nodes(first_meetings(large), sets)).distinct().checkpoint()
            groups = linked_groups(links).checkpoint()
            sets = sets.join(large.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
        large = unsettled(large.select("node", "doc_id"), groups)
        members = branches(large, firsts, level)
        release_finished(docs.sparkSession)
    return links.union(compare_nodes(blocks_of_large(large, linked_groups(links)), sets)).distinct().checkpoint()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id, kept.

    Words are compared with A-Z lower-cased. ``component_id`` is the smallest doc_id that
    links reach, ``kept`` marks the document that has it. Documents without words are
    groups of their own, and so are rows without a doc_id (component_id null, kept).
    Rows that repeat a doc_id are linked by it and each returned.
    """
    work_root(docs.sparkSession)
    sets = document_sets(docs).checkpoint()
    filled = sets.where("print is not null and doc_id is not null")
    prints = filled.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    firsts = (filled.join(prints.select(F.col("first_id").alias("doc_id"), "print"), ["doc_id", "print"], "left_semi")
              .dropDuplicates(["doc_id", "print"]).select("doc_id", "tokens").checkpoint())
    groups = linked_groups(similarity_links(docs, firsts))
    grouped = (sets.select("doc_id", "n_shingles", "print").join(prints, "print", "left")
               .join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return grouped.select("doc_id", F.col("n_shingles").cast("bigint"), component.alias("component_id"),
                          F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row of each group, with their columns as they are.

    Ids may repeat or be missing: rows are told apart by a hash of id and text, which is the
    same whenever the table is read. Rows that agree in both are copies, without words too.
    The row with the smallest doc_id stays.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id").distinct()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (docs.select(row.alias("row"), "doc_id").join(groups, "row")
            .groupBy("component_id").agg(F.min(first).alias("first")).select("first.row"))
    whole = docs.select(F.struct("*").alias("document"), row.alias("row"))
    return whole.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
