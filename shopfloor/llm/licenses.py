"""License scan: an exact set-similarity join of text blocks with license templates.

A block is a window of words, half as long again as the template; line breaks do not
end it. It matches a template when it holds at least ``THRESHOLD`` of the template's
distinct words. Words are ordered by how rare they are in the whole corpus;
a block that matches must hold one of a template's few rarest words (prefix filter)
early enough for the rest to suffice (positional filter) and must be long enough
(length filter). Only blocks that pass all three are counted in full, so no match is
lost and common words start no comparison. The templates are few and fixed, so every
task holds them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import words

THRESHOLD = 0.9
#: Words of a block for each word of the template: room for "the terms of" or for marks of a comment.
STRETCH = 1.5
#: Blocks counted in full at a time.
WINDOWS = 100_000
#: Label and notice; several notices may share a label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Phrases that name a license wherever their words stand side by side.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def split(text: str) -> list[str]:
    """Words in ASCII lower case: runs of ASCII digits, ASCII letters and characters beyond ASCII."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _known(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words, and the place in ``vocabulary`` of each."""
    data = [np.frombuffer(w.encode(), np.uint8) for w in vocabulary]
    hashes = np.array([words.byte_hashes(d).run(np.array([0]), np.array([len(d)]))[0] for d in data], np.uint64)
    order = np.argsort(hashes)
    return hashes[order], order


def _find(data: np.ndarray, offsets: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word, and its place in the vocabulary or -1."""
    data = _LOWER[data]
    start, end = words.bounds(_WORD[data], offsets)
    hashes, place = known
    own = words.byte_hashes(data).run(start, end)
    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    return start, np.where(hashes[at] == own, place[at], -1)


def word_frequencies(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """How often each word of ``vocabulary`` occurs in the whole corpus."""
    known = _known(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for data, offsets in words.slices(batch[0]):
                total += np.bincount(_find(data, offsets, known)[1] + 1, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": vocabulary, "n": total[1:]})

    counts = docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return {w: 0 for w in vocabulary} | dict(map(tuple, counts))


def _match(data, offsets, known, notices: list[tuple[np.ndarray, int]], phrases: list[list[int]], threshold: float):
    """Per text: words, places of phrases with first and last, which phrases and notices it has, best containment."""
    n, size = len(offsets) - 1, len(known[0])
    start, token = _find(data, offsets, known)
    first = np.searchsorted(start, offsets)
    hit = np.flatnonzero(token >= 0)
    text = np.searchsorted(first, hit, "right") - 1
    out = {"n_words": np.diff(first), "n_places": np.zeros(n, np.int64)}
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    has = np.zeros((n, len(phrases)), bool)
    padded = np.concatenate((token, np.full(8, -1)))
    for k, phrase in enumerate(phrases):
        is_here = token[hit] == phrase[0]
        for i, word in enumerate(phrase[1:], 1):
            is_here &= (padded[hit + i] == word) & (hit + i < first[text + 1])
        at, of = hit[is_here] - first[text[is_here]], text[is_here]
        np.add.at(out["n_places"], of, 1)
        np.minimum.at(low, of, at)
        np.maximum.at(high, of, at)
        has[of, k] = True

    found = np.zeros((n, len(notices)), bool)
    score = np.zeros(n)
    for k, (notice, width) in enumerate(notices):  # sorted: rarest first
        need = ceil(threshold * len(notice))
        at = np.full(size, -1)
        at[notice] = np.arange(len(notice))
        rank = at[token[hit]]
        mine = np.flatnonzero(rank >= 0)
        rank, of = rank[mine], text[mine]
        place = hit[mine] + of * width  # so that no window reaches the next text
        begin, end = np.arange(len(mine)), np.searchsorted(place, place + width)
        begin = begin[end - begin >= need]
        chosen = []
        for rarest in range(len(notice) - need + 1):
            here = np.append(0, np.cumsum(rank == rarest))
            rest = np.append(0, np.cumsum(rank > rarest))
            holds = here[end[begin]] > here[begin]
            chosen.append(begin[holds & (1 + rest[end[begin]] - rest[begin] >= need)])
            begin = begin[~holds]
        begin = np.concatenate(chosen)
        for some in np.split(begin, range(WINDOWS, len(begin), WINDOWS)):
            cell = some[:, None] + np.arange(width)
            held = np.sort(np.where(cell < end[some][:, None], rank[np.minimum(cell, len(rank) - 1)], -1), axis=1)
            shared = (np.diff(held, axis=1, prepend=-1) > 0).sum(axis=1)
            matched = shared >= need
            found[of[some[matched]], k] = True
            np.maximum.at(score, of[some[matched]], shared[matched] / len(notice))
    return out | {"first": np.where(high < 0, -1, low), "last": high}, has, found, score


def scan(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licenses that its text names.

    ``key``, ``n_words``, ``n_places`` (where a phrase's words stand side by side),
    ``first_word`` and ``last_word`` (least and greatest start of a place, words
    from 0, null without any), ``phrase_labels`` and ``template_labels`` (sorted
    arrays), and ``score``: the greatest share of a matching template's words in one block,
    1 with a phrase, 0 without any label. A null text counts as empty.
    """
    notices = [sorted(set(split(t))) for _, t in templates]
    sequences = [split(p) for _, p in phrases]
    vocabulary = sorted({w for x in (*notices, *sequences) for w in x})
    often = word_frequencies(docs, vocabulary, text)
    vocabulary.sort(key=lambda w: (often[w], w))
    known = _known(vocabulary)
    number = {w: i for i, w in enumerate(vocabulary)}
    sets = [(np.sort([number[w] for w in x]), ceil(STRETCH * len(split(t)))) for x, (_, t) in zip(notices, templates)]
    runs = [[number[w] for w in x] for x in sequences]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    label = lambda names, flags: [sorted({names[k][0] for k in np.flatnonzero(f)}) if f.any() else [] for f in flags]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in words.slices(batch["text"]):
                counts, has, found, score = _match(data, offsets, known, sets, runs, threshold)
                n = len(score)
                some = lambda x: pa.array(x.astype(np.int64), mask=x < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(done, n), pa.array(counts["n_words"]), pa.array(counts["n_places"]),
                        some(counts["first"]), some(counts["last"]),
                        pa.array(label(phrases, has), pa.list_(pa.string())), pa.array(label(templates, found), pa.list_(pa.string())),
                        pa.array(np.where(has.any(axis=1), 1.0, score)),
                    ],
                    ["key", "n_words", "n_places", "first_word", "last_word", "phrase_labels", "template_labels", "score"],
                )
                done += n

    schema = f"key {kind}, n_words long, n_places long, first_word long, last_word long, phrase_labels array<string>, template_labels array<string>, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
