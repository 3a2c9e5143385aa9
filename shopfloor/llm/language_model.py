"""A hidden Markov language model, trained and scored on Spark.

Hidden states emit word classes, and a class emits its words by their counts:

    P(text) = sum over state paths of P(states) P(classes | states)  x  product of P(word | class)

The ``OWN_CLASSES`` most frequent words are classes of their own; all others fall into
``SHARED_CLASSES`` by their hash. So the states' parameters have a fixed size, while the
word counts, which grow with the corpus, stay in a table and are joined.

Training is Baum-Welch: each pass over all training texts computes the expected
counts of transitions and emissions in the tasks, Spark adds them up, and the sums give
the next parameters. A text's probability comes from the scaled forward recursion
over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import words
from shopfloor.sources.workspace import fresh_folder

STATES, ROUNDS = 8, 4
OWN_CLASSES, SHARED_CLASSES = 32_768, 1024
#: Most frequent words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 200_000
#: Tokens of a piece in training; scoring never cuts.
PIECE_TOKENS = 256
#: Tokens handled at a time; training holds about ten doubles a token and state.
SLICE_TOKENS = 200_000
#: Stands for the end of a text among the word hashes.
END = np.uint64(0)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Counts(NamedTuple):
    """Training counts: ``table`` (``word`` hash, ``c``), all tokens, distinct tokens, and the most frequent words."""

    table: DataFrame
    tokens: int
    distinct: int
    held: np.ndarray  # hashes, most frequent first
    held_counts: np.ndarray
    class_tokens: np.ndarray  # of shared classes, without words of their own class
    class_words: np.ndarray


class Model(NamedTuple):
    start: np.ndarray  # state
    move: np.ndarray  # state, next state
    emit: np.ndarray  # class, state


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each ended by ``END``, and where each text begins and the last ends.

    Words are runs of characters other than ASCII white space, in ASCII lower case.
    """
    data = _LOWER[data]
    start, end = words.bounds(~_SPACE[data], offsets)
    hashes = words.byte_hashes(data).run(start, end) | np.uint64(1)
    first = np.searchsorted(start, offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame, training: Column, text: str = "text") -> Counts:
    """Counts every token of the rows for which ``training`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [text_tokens(*x)[0] for x in words.slices(batch[0])]
            if seen:
                word, n = np.unique(np.concatenate(seen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "c"])

    spark = docs.sparkSession
    folder = fresh_folder(spark, "word-counts")
    docs.where(training).select(text).mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")).write.parquet(folder)
    table = spark.read.parquet(folder)
    top = table.orderBy(F.desc("c"), "word").limit(HELD_WORDS).toArrow()
    order = np.lexsort((top["word"].to_numpy(), -top["c"].to_numpy()))
    held, held_counts = top["word"].to_numpy()[order].view(np.uint64), top["c"].to_numpy()[order]
    shared = table.groupBy((F.shiftright("word", 1).bitwiseAND(SHARED_CLASSES - 1)).alias("k")).agg(F.sum("c"), F.count("*")).collect()
    sums = np.zeros((SHARED_CLASSES, 2), np.int64)
    for k, c, n in shared:  # one row a class
        sums[k] = c, n
    tokens, distinct = map(int, sums.sum(axis=0))
    own = held[:OWN_CLASSES]
    np.subtract.at(sums, (own >> np.uint64(1)).astype(np.int64) & (SHARED_CLASSES - 1), np.stack([held_counts[:OWN_CLASSES], np.ones(len(own), np.int64)], 1))
    if not len(held):  # nothing to learn from: a word that no text has
        held, held_counts = np.array([2], np.uint64), np.array([0])
    return Counts(table, tokens, distinct, held, held_counts, sums[:, 0], sums[:, 1])


def encode_texts(docs: DataFrame, counts: Counts, key: str, text: str) -> DataFrame:
    """Writes and returns a row a text: ``id``, ``classes`` of its tokens, its ``rare`` words, and sums over the other tokens.

    ``n_tokens``, ``n_known``, ``base`` (log10 of the smoothed share of all training
    tokens) and ``inner`` (log10 of P(word | class)); ``rare`` words are added by a join.
    """
    spark = docs.sparkSession
    order = np.argsort(counts.held)
    held = counts.held[order]
    klass = (counts.held >> np.uint64(1)).astype(np.int64) & (SHARED_CLASSES - 1)
    inner = np.log10((counts.held_counts + 0.5) / (counts.class_tokens[klass] + 0.5 * (counts.class_words[klass] + 1)))
    inner[:OWN_CLASSES] = 0
    base = np.log10((counts.held_counts + 0.5) / (counts.tokens + 0.5 * (counts.distinct + 1)))
    known = spark.sparkContext.broadcast((held, order, base, inner))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, order, base, inner = known.value
        for batch in batches:
            done = 0
            for data, offsets in words.slices(batch["text"]):
                token, upto = text_tokens(data, offsets)
                n = len(upto) - 1
                at = np.minimum(np.searchsorted(held, token), len(held) - 1)
                found = held[at] == token
                place = np.where(found, order[at], 0)
                shared = OWN_CLASSES + ((token >> np.uint64(1)).astype(np.int64) & (SHARED_CLASSES - 1))
                classes = np.where(found & (place < OWN_CLASSES), place, shared).astype("<u2")
                total = lambda x: np.add.reduceat(np.where(found, x, 0), upto[:-1])
                cut = lambda x, ends: pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
                rare_ends = np.concatenate(([0], np.cumsum(~found)))[upto]
                rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(token[~found].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(done, n), pa.array(np.diff(upto)), pa.array(total(1)), pa.array(total(base[place])), pa.array(total(inner[place])), cut(classes, upto), rare],
                    ["id", "n_tokens", "n_known", "base", "inner", "classes", "rare"],
                )
                done += n

    folder = fresh_folder(spark, "word-classes")
    schema = f"id {kind}, n_tokens long, n_known long, base double, inner double, classes binary, rare array<long>"
    rows.mapInArrow(run, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def _by_time(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the tokens of several sequences by place, where each place begins, and the sequences from the longest on."""
    rank = np.argsort(-sizes, kind="stable")
    begin = np.cumsum(sizes) - sizes
    alive = np.searchsorted(-sizes[rank], -np.arange(sizes.max(initial=0)), "left")  # sequences longer than t
    ends = np.concatenate(([0], np.cumsum(alive)))
    time = np.repeat(np.arange(len(alive)), alive)
    which = np.arange(ends[-1]) - ends[time]
    return begin[rank[which]] + time, ends, rank


def forward(model: Model, classes: np.ndarray, sizes: np.ndarray, start: np.ndarray | None = None):
    """Scaled forward recursion of several sequences at once.

    Natural log-probability of each sequence, and for training the state shares after
    each token, the scales, the emissions, and the order and bounds of ``_by_time``.
    """
    order, ends, rank = _by_time(sizes)
    emission = model.emit[classes[order]]
    share, scale = np.empty_like(emission), np.empty(len(order))
    for t in range(len(ends) - 1):
        i, j = ends[t], ends[t + 1]
        now = (share[ends[t - 1] : ends[t - 1] + j - i] @ model.move if t else model.start if start is None else start[rank[: j - i]]) * emission[i:j]
        scale[i:j] = now.sum(axis=1)
        share[i:j] = now / scale[i:j, None]
    text = rank[np.arange(len(order)) - np.repeat(ends[:-1], np.diff(ends))]
    return np.bincount(text, np.log(scale), len(sizes)), share, scale, emission, order, ends, rank


def expect(model: Model, classes: np.ndarray, sizes: np.ndarray, first: np.ndarray):
    """Expected counts of starts, moves and emissions; ``first`` marks sequences that begin a text, others continue one."""
    steady = np.linalg.matrix_power(model.move, 64)[0]
    start = np.where(first[:, None], model.start, steady)
    total, share, scale, emission, order, ends, rank = forward(model, classes, sizes, start)
    later = np.ones_like(share)
    for t in range(len(ends) - 3, -1, -1):
        i, j, k = ends[t], ends[t + 1], ends[t + 2]
        later[i : i + k - j] = (later[j:k] * emission[j:k] / scale[j:k, None]) @ model.move.T
    state = share * later
    i = ends[1] if len(ends) > 1 else 0
    width = np.diff(ends)
    before = np.arange(i, len(order)) - np.repeat(width[:-1], width[1:])
    move = model.move * (share[before].T @ (later[i:] * emission[i:] / scale[i:, None]))
    own = classes[order]
    emit = np.stack([np.bincount(own, state[:, k], len(model.emit)) for k in range(state.shape[1])], axis=1)
    return state[:i][first[rank]].sum(axis=0), move, emit, total.sum()


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from and to, the classes of their tokens, and the number of tokens of each."""
    sizes = batch["n_tokens"].to_numpy()
    upto = np.concatenate(([0], np.cumsum(sizes)))
    i = 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(upto, upto[i] + SLICE_TOKENS, "right")) - 1)
        yield i, j, np.frombuffer(b"".join(batch["classes"].slice(i, j - i).to_pylist()), "<u2").astype(np.int64), sizes[i:j]
        i = j


def first_model(class_counts: np.ndarray, states: int) -> Model:
    """States that tend to last, with the classes' overall shares spread at random (always alike)."""
    emit = (class_counts + 0.5)[:, None] * np.random.default_rng(11).lognormal(0, 0.7, (len(class_counts), states))
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def train(encoded: DataFrame, counts: Counts, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all rows of ``encoded`` (``n_tokens``, ``classes``), ``rounds`` times."""
    own = np.zeros(OWN_CLASSES, np.int64)
    own[: len(counts.held)] = counts.held_counts[:OWN_CLASSES]
    class_counts = np.concatenate((own, counts.class_tokens))
    model = first_model(class_counts, states)
    n = len(class_counts)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n + states + 1, states))
            for batch in batches:
                for _, _, classes, sizes in _slices(batch):
                    cuts = -(-sizes // PIECE_TOKENS)
                    piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                    length = np.minimum(np.repeat(sizes, cuts) - piece * PIECE_TOKENS, PIECE_TOKENS)
                    start, move, emit, _ = expect(shared.value, classes, length, piece == 0)
                    total[:n] += emit
                    total[n:-1] += move
                    total[-1] += start
            columns = [pa.array(np.arange(len(total))), *(pa.array(x) for x in total.T)]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(f"s{k}" for k in range(states))])

        names = [f"s{k}" for k in range(states)]
        parts = encoded.select("n_tokens", "classes").mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in names))
        sums = np.zeros((n + states + 1, states))
        for row in parts.groupBy("row").agg(*(F.sum(c) for c in names)).collect():  # of fixed number
            sums[row[0]] = row[1:]
        emit = sums[:n] + 0.01 * (class_counts + 0.5)[:, None] / (class_counts + 0.5).sum() * states
        move, start = sums[n:-1] + 0.1, sums[-1] + 0.1
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Scores every row of ``docs`` with a model learned from the rows for which ``held_out`` is false.

    ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word frequency alone)
    and ``score`` (log10 probability by the model). A null text counts as empty. Keys may
    repeat or be null, each row is scored by itself; rows whose ``held_out`` is null train.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    counts = count_words(docs, ~held_out, text)
    encoded = encode_texts(docs.withColumn(key, F.struct(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), held_out.alias("held_out"))), counts, key, text)
    model = encoded.sparkSession.sparkContext.broadcast(train(encoded.where("not id.held_out"), counts, states, rounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, classes, sizes in _slices(batch):
                total = forward(model.value, classes, sizes)[0] / np.log(10)
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns[:5]), pa.array(total)], ["id", "n_tokens", "n_known", "base", "inner", "path"])

    kind = encoded.schema["id"].dataType.simpleString()
    own = encoded.select("id", "n_tokens", "n_known", "base", "inner", "classes").mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, base double, inner double, path double"
    )
    k = F.shiftright("word", 1).bitwiseAND(SHARED_CLASSES - 1).cast("int") + 1
    of_class = lambda x: F.element_at(F.lit([int(v) for v in x]), k)
    c = F.coalesce("c", F.lit(0)) + 0.5
    rare = (
        encoded.select("id", F.explode("rare").alias("word"))
        .join(counts.table, "word", "left")
        .groupBy("id")
        .agg(
            F.count("c").alias("more_known"),
            F.sum(F.log10(c / (counts.tokens + 0.5 * (counts.distinct + 1)))).alias("more_base"),
            F.sum(F.log10(c / (of_class(counts.class_tokens) + 0.5 * (of_class(counts.class_words) + 1)))).alias("more_inner"),
        )
    )
    zero = lambda x: F.coalesce(x, F.lit(0))
    return own.join(rare, "id", "left").select(
        F.col("id.key").alias(key), F.col("id.held_out").alias("held_out"), "n_tokens",
        (F.col("n_known") + zero("more_known")).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base")).alias("base_score"),
        (F.col("path") + F.col("inner") + zero("more_inner")).alias("score"),
    )
