"""Packing of documents into training sequences of fixed length.

Which pieces share a sequence depends on their lengths alone, and lengths are whole
numbers up to the capacity. So the plan is made from the histogram of lengths, a table
of bounded size, and the pieces then find their places by their rank among
those of equal length. The cost of the plan does not grow with the corpus.

The plan first applies the dominance rule of Martello and Toth: a pair that no other
set with the same larger piece can beat is fixed for good. What is left is packed
best-fit, longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import bpe
from shopfloor.llm.sharding import number_rows

#: One kind of sequence: (length, pieces of it) from the front, and how many sequences are alike.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def fix_dominant(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Takes out of ``left`` the sequences that some best packing must contain.

    For the longest piece i and the longest piece k that fits beside it, the
    pair is at least as good as any other set with i if it fills the sequence or if
    no two pieces fit beside i. A piece with nothing beside it stands alone. Pieces
    for which neither holds stay in ``left``.
    """
    out: list[Pattern] = []
    sizes = sorted(s for s, n in left.items() if n)
    for i in sorted(sizes, reverse=True):
        while left.get(i):
            at = bisect_left(sizes, capacity - i + 1) - 1
            while at >= 0 and not left[sizes[at]] - (sizes[at] == i):
                at -= 1
            if at < 0:
                out.append((((i, 1),), left[i]))
                left[i] = 0
                sizes.remove(i)
                break
            k = sizes[at]
            small = [s for s in sizes[:3] for _ in range(min(2, left[s] - (s == i)))][:2]
            if i + k < capacity and len(small) > 1 and i + sum(small) <= capacity:
                break
            n = left[i] // 2 if i == k else min(left[i], left[k])
            out.append((((i, 2),) if i == k else ((i, 1), (k, 1)), n))
            for s in (i, k):
                left[s] -= n
            sizes = [s for s in sizes if left[s]]
    return out


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Packs ``left`` longest first, each piece where the least room remains; equal sequences move as one."""
    open_: dict[int, list[list]] = defaultdict(list)  # room left: [pieces so far, how many]
    rooms: list[int] = []
    done: list[Pattern] = []

    def put(pieces: tuple, n: int, room: int) -> None:
        if room == 0:
            done.append((pieces, n))
            return
        if not open_[room]:
            insort(rooms, room)
        open_[room].append([pieces, n])

    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                each = min(capacity // size, n)
                put(((size, each),), n // each, capacity - size * each)
                n %= each
                continue
            room = rooms[at]
            pieces, m = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = min(room // size, n)
            used = min(m, n // each)
            if m > used:
                put(pieces, m - used, room)
            put((*pieces, (size, each)), used, room - size * each)
            n -= used * each
    return done + [(pieces, n) for kinds in open_.values() for pieces, n in kinds]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold ``counts[length]`` pieces of each length in as few sequences as they can."""
    if any(not 0 < s <= capacity for s in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left = dict(counts)
    fixed = fix_dominant(left, capacity)
    return fixed + best_fit({s: n for s, n in left.items() if n}, capacity)


def pack(pieces: DataFrame, capacity: int, length: str = "length", key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of a sequence lie one after the other from offset 0. ``key`` orders pieces
    of equal length; give ``pieces`` as a written table or checkpoint, for it is read
    several times. An empty table stays empty.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    slots, first, rank = [], 0, defaultdict(int)
    for pattern, n in plan_sequences(counts, capacity):
        offset = 0
        for size, each in pattern:
            slots.append((size, rank[size], rank[size] + n * each, each, first, offset))
            rank[size] += n * each
            offset += size * each
        first += n
    table = pieces.sparkSession.createDataFrame(
        slots, "_size long, _from long, _to long, _each long, _first long, _offset long"
    )
    ranked = number_rows(pieces.withColumn("_key", F.xxhash64(*key)), length, "_key", "_rank")
    nth = F.col("_rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(table), (F.col(length) == F.col("_size")) & F.col("_rank").between(F.col("_from"), F.col("_to") - 1))
        .withColumn("sequence_id", F.col("_first") + F.floor(nth / F.col("_each")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("_size"))
        .drop("_size", "_from", "_to", "_each", "_first", "_offset", "_key", "_rank")
    )


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each document and then ``end_id``, cut only where they exceed ``capacity``.

    One row a piece: ``key``, ``piece`` from 0, ``start`` (tokens of the document
    before it), ``length`` and ``ids``, little-endian unsigned 32-bit numbers. A null
    or empty text has one piece with the end alone.
    """
    source = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(vocabulary))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = bpe.load_once(source.value)
        for batch in batches:
            done = 0
            for part in bpe.text_slices(batch["text"]):
                ids, ends = model.encode(part)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                size = np.diff(ends)
                cuts = -(-size // capacity)
                doc = np.repeat(np.arange(len(part)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                at = np.concatenate((ends[doc] + start, ends[-1:])) * 4
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(doc + done)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data],
                    ["key", "piece", "start", "length", "ids"],
                )
                done += len(part)

    schema = f"key {kind}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
