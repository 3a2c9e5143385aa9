"""Near-duplicate texts by BagMinHash signatures of their word shingles.

A text is the bag of its runs of five words. Two texts are near duplicates when their
bags overlap by 0.8 or more (shared runs over all runs, repeats counted). The
steps, each a distributed job over all texts:

1. ``sign``: a signature of each text, equal at a place with the probability
   of the overlap, and its bands.
2. Texts with an equal band meet; those whose signatures agree well enough form
   tentative groups. Signatures are compared inside the tasks, and only a spanning tree
   of each group leaves them.
3. Within a tentative group the whole bags are compared, and the pairs that
   reach the threshold are linked.
4. Connected texts are one class.

Exact copies are signed alike, so one of them stands for all in steps 2 to 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import words
from shopfloor.llm.groups import connected_components, deal_blocks, merge_labels, pieces

SHINGLE_WORDS = 5
#: Places of a signature; ``BANDS`` bands of ``BAND_PLACES`` miss a pair of overlap 0.8 once in 600 times.
PLACES = 128
BANDS, BAND_PLACES = 21, 6
#: Share of equal places from which a pair is compared in full: four standard deviations below 0.8.
ROUGHLY = 0.66
#: Texts of one block when a large group is compared.
SIGNED_BLOCK, TEXT_BLOCK = 1000, 400

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle, ordered by text.

    Words are cut at white space, in ASCII lower case. A text of one to four words is a
    single shingle; one without words has none.
    """
    data = _LOWER[data]
    start, end = words.bounds(~_SPACE[data], offsets)
    first = np.searchsorted(start, offsets)
    n_words = np.diff(first)
    runs = words.RunHashes(words.byte_hashes(data).run(start, end))
    text = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(start))
    stop = np.minimum(at + SHINGLE_WORDS, first[text + 1]) if len(at) else at
    full = (stop - at == SHINGLE_WORDS) | (at == first[text])
    at, stop, text = at[full], stop[full], text[full]
    hashes = runs.run(at, stop)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))) if len(text) else np.zeros(0, bool)
    where = np.flatnonzero(new)
    return text[where], hashes[where], np.diff(np.append(where, len(text)))


def bag_minhash(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row each; a set without elements has infinite values.

    Every element has a Poisson process of points (time, place, level) for each range of
    levels (0, 1], (1, 2], (2, 4], (4, 8] and so on, as fast as the range is wide. A point
    counts if its level is at most the element's weight, and a place keeps the
    earliest time. Since an element's points up to a level are the same in every
    set, two sets agree at a place with the probability of their weighted overlap. A
    process ends once it is later than all places of its set.
    """
    out = np.full((n, places), np.inf)
    ranges = 1 + np.ceil(np.log2(counts)).astype(np.int64) if len(counts) else counts
    own = np.repeat(np.arange(len(counts)), ranges)
    level = np.arange(len(own)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1, low)
    text, weight = text[own], counts[own]
    state = words.mix(hashes[own] + level.astype(np.uint64) * np.uint64(words.BASE))
    time = np.zeros(len(own))
    unit = 2.0**-53
    while len(time):
        state = words.mix(state + np.uint64(words.BASE))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * unit) / width
        second = words.mix(state ^ np.uint64(0xD1B54A32D192ED03))
        place = (second & np.uint64(0xFFFFFFFF)) % np.uint64(places)
        mark = low + np.ceil(((second >> np.uint64(32)) + np.uint64(1)) * 2.0**-32 * width)
        counted = mark <= weight
        np.minimum.at(out.reshape(-1), text[counted] * places + place[counted].astype(np.int64), time[counted])
        active = time < out.max(axis=1)[text]
        time, state, text, weight, low, width = (x[active] for x in (time, state, text, weight, low, width))
    return out


def sign(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``copy`` (128 bits that equal texts share), ``bands`` and ``sketch`` (a byte a place); null without words."""
    rows = docs.select(F.col(key).alias("id"), F.unhex(F.md5(text)).alias("copy"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    salts = words.mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(words.BASE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in words.slices(batch["text"]):
                n = len(offsets) - 1
                values = bag_minhash(*shingle_bags(data, offsets), n)
                none = np.isinf(values[:, 0])
                bits = words.mix(values.astype(np.float32).view(np.uint32).astype(np.uint64) + np.uint64(1))
                bands = np.zeros((n, BANDS), np.uint64) + salts
                for i in range(BAND_PLACES):
                    bands = words.mix(bands * np.uint64(words.BASE) + bits[:, i : BANDS * BAND_PLACES : BAND_PLACES])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).reshape(-1)), mask=pa.array(none)
                )
                sketch = pa.array([None if e else s.tobytes() for e, s in zip(none, bits.astype(np.uint8))], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(done, n), batch["copy"].slice(done, n), lists, sketch], ["id", "copy", "bands", "sketch"]
                )
                done += n

    return rows.mapInArrow(run, f"id {kind}, copy binary, bands array<long>, sketch binary")


def _links(ids: pa.ChunkedArray, a: list[np.ndarray], b: list[np.ndarray]) -> pa.Table:
    take = lambda x: ids.take(pa.array(np.concatenate([np.empty(0, np.int64), *x])))
    return pa.table({"a": take(a), "b": take(b)})


def _rough_links(table: pa.Table) -> pa.Table:
    """A spanning tree of the texts of each piece whose sketches agree."""
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
    need = int(PLACES * ROUGHLY)
    a, b = [], []
    for rows, side in pieces(table):
        own = sketch[rows]
        labels = np.arange(len(rows))
        for i in range(len(rows) - 1) if side[-1] == 0 else np.flatnonzero(side == 0):
            later = own[i + 1 :] if side[-1] == 0 else own[side == 1]
            near = np.flatnonzero((later == own[i]).sum(axis=1) >= need) + (i + 1 if side[-1] == 0 else np.argmax(side))
            if len(near):
                merge_labels(labels, np.append(near, i))
        moved = np.flatnonzero(labels != np.arange(len(rows)))
        a.append(rows[moved])
        b.append(rows[labels[moved]])
    return _links(table["id"], a, b)


def overlaps(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Shared elements of each pair of ``n`` bags, repeats counted: element k of a shingle that occurs k times or more."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.repeat(text, counts)
    element = np.repeat(hashes, counts) + nth.astype(np.uint64) * np.uint64(words.BASE)
    _, column, often = np.unique(element, return_inverse=True, return_counts=True)
    shared = often > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, text = number[column[keep]], text[keep]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    out = np.zeros((n, n), np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(column, (begin, begin + 4096))
        part = np.zeros((n, 4096), np.float32)
        part[text[i:j], column[i:j] - begin] = 1
        out += part @ part.T
    return out


def _exact_links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        a, b = [], []
        for rows, _ in pieces(table):
            rows = rows[np.unique(table["id"].take(pa.array(rows)).to_numpy(), return_index=True)[1]]
            texts = pa.array(table["text"].take(pa.array(rows)).to_pylist(), pa.large_string()).cast(pa.large_binary())
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            bags = shingle_bags(data, np.frombuffer(texts.buffers()[1], np.int64)[: len(rows) + 1])
            shared = overlaps(*bags, len(rows))
            size = np.bincount(bags[0], weights=bags[2], minlength=len(rows))
            linked = shared >= threshold * (size[:, None] + size - shared) - 1e-9
            labels = np.arange(len(rows))
            for i in range(len(rows)):
                merge_labels(labels, np.append(np.flatnonzero(linked[i]), i))
            moved = np.flatnonzero(labels != np.arange(len(rows)))
            a.append(rows[moved])
            b.append(rows[labels[moved]])
        return _links(table["id"], a, b)

    return run


def find_classes(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id``, the smallest key of the text's class, for every row of ``docs``.

    Texts belong together when near duplicates connect them. ``key`` is a unique
    integer. A null text and one without words stand alone unless they are exact copies;
    null texts are not copies of each other. ``threshold`` is 0.8 or more: the bands are
    laid out for that.
    """
    if threshold < 0.8:
        raise ValueError("threshold must be 0.8 or more")
    kind = docs.schema[key].dataType.simpleString()
    signed = sign(docs, key, text).checkpoint()
    firsts = signed.where("copy is not null").groupBy("copy").agg(F.min("id").alias("first"))
    copies = signed.select("id", "copy").join(firsts, "copy", "left").select("id", F.coalesce("first", "id").alias("first"))
    copies = copies.checkpoint()
    single = signed.join(copies.where("id = first").select("id"), "id").where("bands is not null")

    bands = single.select("id", F.explode("bands").alias("band"))
    shared = bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band").checkpoint()
    met = deal_blocks(shared, "band", "id", SIGNED_BLOCK).join(single.select("id", "sketch"), "id")
    rough = met.select("task", "piece", "side", "id", "sketch").groupBy("task").applyInArrow(_rough_links, f"a {kind}, b {kind}")
    tentative = connected_components(rough).withColumnsRenamed({"node": "id"}).checkpoint()

    dealt = deal_blocks(tentative, "component", "id", TEXT_BLOCK)
    full = dealt.join(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id")
    exact = full.select("task", "piece", "side", "id", "text").groupBy("task").applyInArrow(_exact_links(threshold), f"a {kind}, b {kind}")
    classes = connected_components(exact).select(F.col("node").alias("first"), "component")
    return copies.join(classes, "first", "left").select(
        F.col("id").alias(key), F.coalesce("component", "first").alias("class_id")
    )
