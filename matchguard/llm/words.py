"""Words of documents as 64-bit hashes, the shared ground of the text operators.

A text arrives as UTF-8 bytes. Words are runs of anything but ASCII white space. Each
worker remembers the hashes of the words it has met, so a text costs one dictionary
lookup a word and everything after that is NumPy arithmetic on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a memory holds unless told otherwise, some 20 MB. A worker keeps its memories
#: from task to task, so only those whose words are costly to work out should hold more.
MAX_WORDS = 100_000

#: Rows of a batch that are Python objects at the same time.
ROWS_AT_ONCE = 500

#: Odd multipliers that tell the places of an n-gram's words apart.
PLACES = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


class WordMemory(dict):
    """Word -> bytes worked out by ``code``, bounded in size.

    The first words stay, among them the frequent ones, and rare words that follow are
    worked out each time. After many such words the texts may have changed, so the memory
    starts anew.
    """

    def __init__(self, code: Callable[[bytes], bytes], most: int = MAX_WORDS):
        super().__init__()
        self.code, self.most, self.missed = code, most, 0

    def __missing__(self, word: bytes) -> bytes:
        found = self.code(word)
        if len(self) < self.most:
            self[word] = found
        else:
            self.missed += 1
            if self.missed == 10 * self.most:
                self.clear()
                self.missed = 0
        return found


def hash_bytes(word: bytes) -> bytes:
    return blake2b(word, digest_size=8).digest()


_hashes = WordMemory(hash_bytes)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(_hashes.__getitem__, words)), dtype="<u8")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the high bits of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each window of n words, in order; none if there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:count] * PLACES[0]
    for i in range(1, n):
        total = total + hashes[i:count + i] * PLACES[i]
    return mixed(total)


def map_rows(df: DataFrame, columns: dict, schema: str,
             rows: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Run ``rows`` over each partition's rows, a batch at a time in and out.

    ``columns`` names the inputs and says how each is computed, so columns of the frame
    with clashing names do no harm. ``rows`` gets and yields plain tuples.
    """
    narrow = df.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n)
                         for n, c in columns.items()])
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def given() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))

        held, size = [], 0
        for row in rows(given()):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str, list)))
            if len(held) >= 5000 or size >= 8_000_000:
                yield to_batch(held)
                held, size = [], 0
        if held:
            yield to_batch(held)

    def to_batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return narrow.mapInArrow(run, fields)


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
