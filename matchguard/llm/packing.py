"""Packing tokenized documents into training sequences of fixed capacity.

Documents become token ids, long ones are cut at the capacity, and the pieces are packed
by bounded-space online best fit: a task holds a fixed number of open sequences, found by
free space through one bitset; a piece goes where it leaves the least room, and when all
places are taken the fullest open sequence closes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchguard.llm.words import MAX_WORDS, WordMemory, map_rows, text_bytes

CAPACITY = 4096
END_OF_TEXT = 1
OPEN_SEQUENCES = 1024
#: Tasks that pack, for each core: enough to share the work evenly, as each leaves some sequences partly filled.
TASKS_PER_CORE = 4

_memories: dict[str, WordMemory] = {}


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_ids(path: str) -> WordMemory:
    """Token ids (little-endian unsigned 32-bit) of words, remembered by this worker.

    Holds for vocabularies whose tokens never span white space and that drop it, so that
    a text's ids are those of its words one after another.
    """
    if path not in _memories:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(word: bytes) -> bytes:
            ids = tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        _memories[path] = WordMemory(encode, 5 * MAX_WORDS)
    return _memories[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_TEXT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document as pieces of at most ``capacity`` token ids.

    A document's ids are its text's and then ``end_id``; a null or empty text is just
    ``end_id``. Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids (binary, little-endian unsigned 32-bit). Rows that repeat stay repeated.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        memory = word_ids(tokenizer_path)
        for doc_id, content in rows:
            ids = b"".join(map(memory.__getitem__, content.split())) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                yield doc_id, piece, at // 4, len(part) // 4, part

    return map_rows(docs, {"doc_id": key, "content": text_bytes(text)},
                    "doc_id bigint, piece int, start bigint, length bigint, ids binary", cut)


class OpenSequences:
    """Open sequences by free space; bit f of ``spaces`` is set if one has f places free."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.spaces, self.count = 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def take(self, space: int) -> int:
        found = self.by_space[space].pop()
        self.count -= 1
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` ids."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        rest = space - length
        if rest:
            if self.count == self.most:
                self.take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[rest].append(sequence)
            self.spaces |= 1 << rest
            self.count += 1
        return sequence, self.capacity - space


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; pieces of a sequence leave no gaps.

    ``pieces`` has doc_id, piece and a length from 1 to ``capacity``; further columns are
    carried along, and columns named like the two added ones are replaced. Pieces are
    dealt out and ordered by a hash of their key, so any one source or length is spread
    evenly and a task that runs again packs its pieces as before. A task packs several small
    partitions one after another into the same open sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(order).sortWithinPartitions(order, *[c for c, t in pieces.dtypes if t != "void"])
    dealt = dealt.coalesce(TASKS_PER_CORE * pieces.sparkSession.sparkContext.defaultParallelism)
    schema = ", ".join(f"`{n}` {t}" for n, t in dealt.dtypes) + ", sequence_id bigint, offset bigint"
    at = dealt.columns.index("length")

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        bins = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for row in rows:
            yield (*row, *bins.place(row[at]))

    return map_rows(dealt, {c: c for c in dealt.columns}, schema, pack)
