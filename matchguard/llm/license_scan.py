"""License scan: licence phrases, and notices found by an exact set-similarity join.

A text is read in overlapping blocks; a block holds a notice if a span about as long as the
notice has at least a given share of its words in their order. Blocks that can are found by
comparing sets of words. The words of all notices are ordered
by how many documents have them, rarest first, so a notice can only be in blocks that hold
one of its few rarest words. These blocks must then hold enough notice words, and enough
of them from the first match on, before the order is compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame

from matchguard.llm.words import WordMemory, map_rows, text_bytes

#: Licence phrases and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices of public licences.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0; you may not use this file except in"
                  " compliance with the License.",
    "apache-2.0-short": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted"
           " provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License"
                  " as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
                  " and associated documentation files",
    "mit-short": "Released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Conditions of Creative Commons licences; one more or less is another licence.
CONDITIONS = frozenset(b"nc nd sa noncommercial noderivatives sharealike".split())
#: Words that tell licences apart. A notice of at most ``SHORT`` words is only found with those it has, and with its
#: numbers, which are versions; in a longer one no single word decides.
TELLING = CONDITIONS | frozenset(b"apache cc gnu mit mozilla".split())
SHORT = 32

UNKNOWN = 0xFFFF
#: Lower-cases A-Z, keeps digits, letters and all beyond ASCII, and blanks the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def words_of(content: bytes) -> list[bytes]:
    return content.translate(LETTERS).split()


def vocabulary_memory(order: list[bytes]) -> WordMemory:
    """Word -> its place in ``order`` as two bytes, or ``UNKNOWN``."""
    places = {w: i for i, w in enumerate(order)}
    return WordMemory(lambda w: places.get(w, UNKNOWN).to_bytes(2, "little"))


def document_frequencies(docs: DataFrame, vocabulary: list[bytes]) -> Counter:
    """How many documents hold each word of the vocabulary; a count a word and task travels."""
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        memory, found = vocabulary_memory(vocabulary), np.zeros(UNKNOWN + 1, dtype=np.int64)
        for (content,) in rows:
            found[np.unique(np.frombuffer(b"".join(map(memory.__getitem__, words_of(content))), dtype="<u2"))] += 1
        yield from ((i, int(found[i])) for i in range(len(vocabulary)))

    counted = map_rows(docs, {"content": text_bytes()}, "word int, n bigint", count).groupBy("word").sum("n")
    return Counter({vocabulary[w]: n for w, n in counted.collect()})


class Notice:
    """A notice as places in the frequency order, rarest first, and in the order of its text."""

    def __init__(self, label: str, text: list[bytes], place: Mapping[bytes, int], least: float):
        self.label, self.length = label, len(text)
        self.words = sorted({place[w] for w in text})
        self.in_order = max(1, math.ceil(least * len(text) - 1e-9))
        self.needed = max(1, len(self.words) - (len(text) - self.in_order))
        self.prefix = set(self.words[:len(self.words) - self.needed + 1])
        short = len(text) <= SHORT
        self.telling = {place[w] for w in text if short and (w in TELLING or w.isdigit())}
        self.foreign = {place[w] for w in CONDITIONS.difference(text) if short}
        self.step = max(1, len(text) // 32)
        self.span = len(text) + len(text) // 4 + self.step - 1
        self.bits: dict[int, int] = {}
        for i, w in enumerate(text):
            self.bits[place[w]] = self.bits.get(place[w], 0) | 1 << i

    def share(self, block: list[int]) -> float:
        """The largest share of the notice's words that a span of the block has in order, or 0 below the least one."""
        held = set(block)
        first = next((i for i, w in enumerate(self.words) if w in held), len(self.words))
        if len(self.words) - first < self.needed or not self.telling <= held:
            return 0.0
        if len(held.intersection(self.words)) < self.needed:
            return 0.0
        best = 0
        for start in range(0, len(block), self.step):
            if self.step > 1 or block[start] in self.bits:
                found, end = self.common(block[start:start + self.span])
                if found > best and found >= self.in_order:
                    span = set(block[start:start + end])
                    if self.telling <= span and self.foreign.isdisjoint(span):
                        best = found
        return best / self.length

    def common(self, span: list[int]) -> tuple[int, int]:
        """Length of the longest common subsequence of notice and span, and where in the span it is reached.

        A bit for each word of the notice is 0 where the subsequence grows.
        """
        full = row = (1 << self.length) - 1
        found = end = 0
        for at, word in enumerate(span, 1):
            if bits := self.bits.get(word):
                hit = row & bits
                row = (row + hit | row - hit) & full
                if self.length - row.bit_count() > found:
                    found, end = self.length - row.bit_count(), at
        return found, end


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their
    smallest and largest start, null without any), base_labels, labels (notices' too; both
    sorted and comma-joined, empty without any) and score: 1 with a phrase, else the
    largest share of a notice found, else 0. A null text counts as empty; rows that repeat
    stay repeated.
    """
    split = {p: words_of(p.encode()) for p in phrases}
    texts = {label: words_of(t.encode()) for label, t in notices.items()}
    vocabulary = sorted({w for words in (*split.values(), *texts.values(), CONDITIONS) for w in words})
    often = document_frequencies(docs, vocabulary)
    order = sorted(vocabulary, key=lambda w: (often[w], w))
    place = {w: i for i, w in enumerate(order)}
    base = [([place[w] for w in words], phrases[p]) for p, words in split.items() if words]
    wanted = [Notice(label, words, place, least) for label, words in texts.items() if words]
    rare = np.zeros(UNKNOWN + 1, dtype=bool)
    rare[list({w for n in wanted for w in n.prefix})] = True

    def notices_in(ids: np.ndarray) -> dict[str, float]:
        found: dict[str, float] = {}
        hits = np.flatnonzero(rare[ids])
        for notice in wanted if len(hits) else ():
            half = notice.span  # every span lies whole in one of the blocks, which overlap by half
            own = np.unique(hits[np.isin(ids[hits], list(notice.prefix))] // half).tolist()
            for block in sorted({max(b, 0) for h in own for b in (h - 1, h)}):
                if share := notice.share(ids[block * half:(block + 2) * half].tolist()):
                    found[notice.label] = max(share, found.get(notice.label, 0.0))
        return found

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        memory = vocabulary_memory(order)
        for doc_id, content in rows:
            ids = np.frombuffer(b"".join(map(memory.__getitem__, words_of(content))), dtype="<u2")
            starts, labels = [], set()
            for words, label in base:
                n = len(ids) - len(words) + 1
                if n > 0:
                    match = ids[:n] == words[0]
                    for i, w in enumerate(words[1:], 1):
                        match &= ids[i:n + i] == w
                    at = np.flatnonzero(match).tolist()
                    starts += at
                    labels |= {label} if at else set()
            found = notices_in(ids)
            yield (doc_id, len(ids), len(starts), min(starts, default=None), max(starts, default=None),
                   ",".join(sorted(labels)), ",".join(sorted(labels | set(found))),
                   1.0 if starts else max(found.values(), default=0.0))

    return map_rows(docs, {"doc_id": "doc_id", "content": text_bytes()},
                    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
                    " base_labels string, labels string, score double", scan)
