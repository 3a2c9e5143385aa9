"""Byte-pair encoding and decoding with a public vocabulary file.

The file describes a word-level BPE model: texts are normalised and cut into words,
and the symbols of each word are merged pair by pair, the pair that the file lists
first before all others. No word spans white space, so a task encodes each distinct
run between white space once, remembers its ids, and gathers the ids of whole texts
in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from json import dumps, loads
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes up to which words are merged side by side.
SHORT_WORD = 64
#: Bytes of runs between white space that a task remembers; then it forgets the later half, as frequent runs come early.
REMEMBERED = 50_000_000
#: Bytes that a remembered run takes besides its letters and ids.
ENTRY = 100
#: Characters of text encoded at a time.
SLICE_CHARS = 1_000_000
#: Letters of the Latin alphabets need no normalisation beyond lower case.
_LATIN = re.compile("[!-~¡-¬®-ɏ]+")
_LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ɏ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ɏ0-9²³¹¼½¾]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _Runs(dict):
    """Numbers of the runs seen so far. A new one is noted in ``new`` and gets its ids with the others of its batch."""

    def __init__(self):
        self.new: list[str] = []
        self.letters = 0
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, run: str) -> int:
        self.new.append(run)
        self.letters += getsizeof(run)
        self[run] = n = len(self)
        return n

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate((self.ids, ids))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.new = []

    def size(self) -> int:
        """Bytes that the runs and their ids take, about."""
        return self.letters + self.ids.nbytes + ENTRY * len(self)

    def forget(self, most: int) -> None:
        """Keeps the first runs, up to ``most`` bytes."""
        sizes = np.fromiter(map(getsizeof, self), np.int64, len(self))
        taken = np.cumsum(sizes + ENTRY + np.diff(self.ends) * self.ids.itemsize)
        kept = int(np.searchsorted(taken, most, side="right"))
        runs, self.letters = list(islice(self, kept)), int(sizes[:kept].sum())
        self.clear()
        self.update(zip(runs, range(kept)))
        self.ids, self.ends = self.ids[: self.ends[kept]], self.ends[: kept + 1]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pieces of ``values``, one after the other."""
    upto = np.cumsum(sizes)
    return values[np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]


class Vocabulary:
    """Merges and tokens of a vocabulary file's text; encodes lists of texts."""

    def __init__(self, source: str):
        file = loads(source)
        self.ids = file["model"]["vocab"]
        self.suffix = file["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        rules = {"added_tokens": [], "post_processor": None, "model": file["model"] | {"vocab": {}, "merges": []}}
        self.rules = Tokenizer.from_str(dumps(file | rules))  # only to normalise texts and cut words
        letters = byte_letters()
        self.byte = {c: b for b, c in enumerate(letters)}
        self.inner = np.array([self.ids[c] for c in letters])
        self.last = np.array([self.ids[c + self.suffix] for c in letters])
        merges = file["model"]["merges"]
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.made = np.array([self.ids[a + b] for a, b in merges])
        self.runs = _Runs()

    def split(self, run: str) -> list[bytes]:
        """The words of a run in UTF-8."""
        run = run.lower() if _LATIN.fullmatch(run) else run
        if _LATIN.fullmatch(run):
            return [w.encode() for w in _LATIN_WORDS.findall(run)]
        parts = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(run))
        return [bytes(map(self.byte.__getitem__, w)) for w, _ in parts]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the file of each pair of symbols, or the number of merges for a pair that never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], len(self.pairs))

    def encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all runs, and how many each has."""
        number: dict[bytes | str, int] = {}
        words, cuts = [], []
        for run in runs:
            own = [run] if run[0] == " " else self.split(run)  # marks are set apart by ``cut``
            words += [number.setdefault(w, len(number)) for w in own]
            cuts.append(len(own))
        ids, sizes = self.merge(list(number))
        starts = np.cumsum(sizes) - sizes
        words = np.array(words, np.int64)
        per_run = np.concatenate(([0], np.cumsum(sizes[words])))[np.concatenate(([0], np.cumsum(cuts, dtype=np.int64)))]
        return gather(ids, starts[words], sizes[words]), np.diff(per_run)

    def merge(self, words: list[bytes | str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and how many each has. Short words of like length are merged side by side."""
        sizes = np.array([len(w) for w in words], np.int64)
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        short = []
        for i, word in enumerate(words):
            if isinstance(word, str):
                out[i] = np.array([self.special[word[1:]]])
            elif len(word) > SHORT_WORD:
                symbols = self.inner[np.frombuffer(word, np.uint8)]
                symbols[-1] = self.last[word[-1]]
                out[i] = self.merge_long(symbols)
            else:
                short.append(i)
        short = np.array(short, np.int64)
        short = short[np.argsort(sizes[short], kind="stable")]
        pieces, lengths = [np.empty(0, np.int64)], np.zeros(len(words), np.int64)
        for begin in range(0, len(short), 4096):
            own = short[begin : begin + 4096]
            ids, lengths[own] = self.merge_short([words[i] for i in own], sizes[own])
            pieces.append(ids)
        rest = np.setdiff1d(np.arange(len(words)), short)
        lengths[rest] = [len(out[i]) for i in rest]
        order = np.concatenate((short, rest))
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(np.concatenate((*pieces, *(out[i] for i in rest))), starts, lengths), lengths

    def merge_short(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row i holds the parts of word i, each at its first byte, and the rank of each part with the next.

        Every round finds the least rank of each row, deletes the boundary there, and
        refreshes the ranks on both sides.
        """
        n, width = len(words), int(sizes[-1])
        row = np.arange(n)
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        parts = self.inner[data]
        parts[row, sizes - 1] = self.last[data[row, sizes - 1]]
        parts[np.arange(width) >= sizes[:, None]] = -1
        none = len(self.pairs)
        ranks = np.full((n, width), none)
        at, place = np.nonzero(parts[:, 1:] >= 0)
        ranks[at, place] = self.rank(parts[at, place], parts[at, place + 1])
        after = np.tile(np.arange(1, width + 1), (n, 1))  # where the next part begins
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        while len(row):
            i = ranks[row].argmin(axis=1)
            least = ranks[row, i]
            go = least < none
            row, i, least = row[go], i[go], least[go]
            parts[row, i] = new = self.made[least]
            gone = after[row, i]
            parts[row, gone] = -1
            ranks[row, gone] = none
            after[row, i] = following = after[row, gone]
            ranks[row, i] = none
            some = following < sizes[row]
            r, f = row[some], following[some]
            before[r, f] = i[some]
            ranks[r, i[some]] = self.rank(new[some], parts[r, f])
            some = i > 0
            r, f = row[some], before[row[some], i[some]]
            ranks[r, f] = self.rank(parts[r, f], new[some])
        left = parts >= 0
        return parts[left], left.sum(axis=1)

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """One word with all places of its first pair at once: no merge makes a pair that comes earlier in the file."""
        while len(parts) > 1:
            ranks = self.rank(parts[:-1], parts[1:])
            best = ranks.min()
            if best == len(self.pairs):
                break
            at = np.flatnonzero(ranks == best)
            nth = np.arange(len(at))
            nth -= np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, nth, 0))
            at = at[nth % 2 == 0]  # of places that overlap every other one, from the left
            parts[at] = self.made[best]
            parts = np.delete(parts, at + 1)
        return parts

    def cut(self, text: str) -> list[str]:
        """The runs between white space, in ASCII lower case; marks of special tokens stand apart after a space."""
        if "<|" in text and self.marks.search(text):
            return [r for x in self.marks.split(text) for r in ([" " + x] if x in self.special else self.cut(x))]
        text = text.encode().lower().decode()  # ASCII letters only, so that fewer runs differ
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            return [r for r in re.split(r"[^\S\x1c-\x1f]+", text) if r]
        return text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text begins and the last one ends."""
        if self.runs.size() > REMEMBERED:
            self.runs.forget(REMEMBERED // 2)
        look, rows = self.runs.__getitem__, []
        for text in texts:
            runs = self.cut(text)
            rows.append(np.fromiter(map(look, runs), np.int32, len(runs)))
        if self.runs.new:
            self.runs.add(*self.encode_runs(self.runs.new))
        at = np.concatenate(rows) if rows else np.empty(0, np.int32)
        starts = self.runs.ends[at]
        sizes = self.runs.ends[at + 1] - starts
        upto = np.concatenate(([0], np.cumsum(sizes)))
        return gather(self.runs.ids, starts, sizes).astype(np.int32), upto[np.cumsum([0, *map(len, rows)])]


_VOCABULARIES: dict[int, Vocabulary] = {}


def load_once(source: str) -> Vocabulary:
    """The vocabulary of a file's text, built once in each Python process."""
    key = hash(source)
    if key not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[key] = Vocabulary(source)
    return _VOCABULARIES[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_names(path: str) -> pa.Array:
    """The tokens of a vocabulary file in the order of their ids."""
    file = loads(read_vocabulary(path))
    names = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)])


def text_slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def spell(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens of each list as the vocabulary spells them, joined by spaces."""
    mask = ids.is_null() if ids.null_count else None
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values), mask=mask), " ")


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key`` and ``ids``, the token ids of each text as an array of ints, for every row of ``docs``.

    ``vocabulary`` is the path of the file, read where the job is started and sent to
    the tasks. No start or end token is added; their marks inside a text are encoded
    as these tokens. A null or empty text has an empty array. With ``decoded`` a column of this
    name holds the text that the ids decode to, see ``decode``, without a second pass.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    tokens = docs.sparkSession.sparkContext.broadcast(token_names(vocabulary)) if decoded else None
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_once(source.value)
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                ids, ends = model.encode(part)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                columns = {"key": batch["key"].slice(done, len(part)), "ids": lists}
                if decoded:
                    columns["decoded"] = spell(lists, tokens.value)
                yield pa.RecordBatch.from_pydict(columns)
                done += len(part)

    schema = f"key {kind}, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode(ids: Column, vocabulary: str, spark: SparkSession) -> Column:
    """The tokens of ``ids`` as the file spells them, joined by spaces. No ids give an empty text, null gives null."""
    tokens = spark.sparkContext.broadcast(token_names(vocabulary))

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        return spell(column, tokens.value)

    return join(ids)
