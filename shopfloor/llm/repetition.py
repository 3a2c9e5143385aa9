"""Quality rules that measure how much of a text repeats itself.

Words are runs of characters other than ASCII white space. Every text is hashed
once with a polynomial hash over its UTF-8 bytes; the hash of any word, line or
run of ``n`` words then follows from two prefix sums, so several n-gram lengths
cost one pass. Hashes have 64 bits: two different passages of one text are taken
for equal with a chance of about 2**-64 a pair.

All arithmetic runs in numpy over slices of some megabytes; a longer text
is a slice of its own, never cut.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import words

#: Greatest share of a text's word characters inside runs of n words that occur twice or more.
NGRAM_SHARES = {5: 0.30, 10: 0.25, 20: 0.25}
#: Greatest share of a text's word characters on lines that repeat an earlier line.
LINE_SHARE = 0.30
#: Greatest number of symbol characters a word.
SYMBOLS_A_WORD = 0.10

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def _per_text(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def measure(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts for texts that lie back to back in ``data``, text ``i`` from ``offsets[i]`` to ``offsets[i + 1]``."""
    n = len(offsets) - 1
    word = ~_SPACE[data]
    start, end = words.bounds(word, offsets)
    points = np.concatenate(([0], np.cumsum(word & ((data & 0xC0) != 0x80), dtype=np.int64)))
    sums = words.byte_hashes(data)
    first = np.searchsorted(start, offsets)
    text_of = np.repeat(np.arange(n), np.diff(first))
    chars = points[end] - points[start]
    out = {
        "n_words": np.diff(first),
        "word_chars": _per_text(first, chars),
        "n_symbols": _per_text(offsets, _SYMBOL[data]),
    }

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line_start, line_end = breaks[:-1], breaks[1:]
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10)) if len(data) else line_end
    filled = points[line_end] > points[line_start]
    line_start, line_end = line_start[filled], line_end[filled]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    salt = words.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(words.BASE))
    _, again = _repeated(sums.run(line_start, line_end) + salt[line_text])
    lines = np.searchsorted(line_start, offsets)
    out["n_dup_lines"] = _per_text(lines, again)
    out["dup_line_chars"] = _per_text(lines, (points[line_end] - points[line_start]) * again)

    of_words = words.RunHashes(sums.run(start, end))
    at = np.arange(len(start))
    for size in sorted(lengths):
        at = at[at + size <= first[text_of[at] + 1]]
        twice, _ = _repeated(of_words.run(at, at + size) + salt[text_of[at]])
        at = at[twice]  # a longer run can only repeat where this one does
        depth = np.zeros(len(start) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.subtract.at(depth, at + size, 1)
        inside = np.cumsum(depth[:-1]) > 0
        out[f"repeat_words_{size}"] = _per_text(first, inside)
        out[f"repeat_chars_{size}"] = _per_text(first, inside * chars)
    return out


def measure_repetition(docs: DataFrame, text: str = "text", lengths: tuple[int, ...] = tuple(NGRAM_SHARES), out: str = "repetition") -> DataFrame:
    """Adds ``out`` to ``docs``, a struct with the counts of each row's text, all long.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``dup_line_chars``, and for each length n
    ``repeat_words_n`` and ``repeat_chars_n``: words, and their characters, inside
    runs of n words that occur at least twice, the first occurrence included. A
    null or empty text has zeros.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars"]
    counts += [f"{what}_{n}" for n in sorted(lengths) for what in ("repeat_words", "repeat_chars")]

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in counts) + ">")
    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(*x, lengths) for x in words.slices(texts)]
        column = lambda c: np.concatenate([np.empty(0, np.int64), *(p[c] for p in parts)]).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(column(c)) for c in counts], counts)

    return docs.withColumn(out, run(F.col(text)))


class Verdict(NamedTuple):
    too_short: Column
    repetitive: Column
    kept: Column


def judge(shares: dict[int, float] = NGRAM_SHARES, line_share: float = LINE_SHARE, symbols: float = SYMBOLS_A_WORD, counts: str = "repetition") -> Verdict:
    """Conditions on the struct that ``measure_repetition`` adds.

    ``too_short``: under ten words. ``repetitive``: over a fifth of the words are in
    repeated five-word runs. ``kept`` is false for either fault, for a text whose
    characters on repeated lines or inside repeated n-grams exceed ``line_share`` or
    ``shares``, and for one with more than ``symbols`` symbol characters a word.
    """
    c = lambda name: F.col(f"{counts}.{name}")
    short = c("n_words") < 10
    repetitive = 100 * c("repeat_words_5") > 20 * c("n_words")
    over = (c("dup_line_chars") > line_share * c("word_chars")) | (c("n_symbols") > symbols * c("n_words"))
    for n, share in shares.items():
        over |= c(f"repeat_chars_{n}") > share * c("word_chars")
    return Verdict(short, repetitive, ~(short | repetitive | over))
