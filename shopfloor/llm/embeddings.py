"""Near-duplicate embeddings through an index of pivot permutations.

Pivots are a sample of the vectors, none close to another, so that a dense group does not
scatter over many pivots of its own. Every vector is described by its nearest pivots, and
an inverted list per pivot and label holds the vectors near it. Vectors that nearly
coincide see nearly the same pivots, so they meet in a list; pairs in it that share
enough pivots are verified by their cosine. A pair that meets in several lists counts
in the list of its first shared pivot only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.groups import connected_components, deal_blocks, merge_labels, pieces

#: Pivots that describe a vector, and how many of them a pair must share to be verified.
NEAREST, SHARED = 6, 2
#: Cosine from which one pivot stands for another.
ALIKE = 0.9
#: Vectors of one block when a long list is compared.
BLOCK = 1000


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that hold a usable vector, and these vectors in double precision at length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    start = np.cumsum(size) - size
    rows, units = [], []
    for width in np.unique(size[size > 0]):
        own = np.flatnonzero(size == width)
        vectors = values[start[own][:, None] + np.arange(width)]
        with np.errstate(invalid="ignore", over="ignore", divide="ignore"):
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
            vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        good = np.isfinite(vectors).all(axis=1)
        rows.append(own[good])
        units += list(vectors[good])
    return np.concatenate([np.empty(0, np.int64), *rows]), units


def _fit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """The vectors as one matrix, cut or filled with zeros to ``width``."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors).reshape(-1, width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: min(width, len(v))] = v[:width]
    return out


def thin_out(pivots: np.ndarray) -> np.ndarray:
    """The pivots in order, without those whose cosine with an earlier kept one is ``ALIKE`` or more."""
    kept = np.zeros(len(pivots), bool)
    for i, pivot in enumerate(pivots):
        kept[i] = not (pivots[kept] @ pivot >= ALIKE).any()
    return pivots[kept]


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``unit`` (doubles as bytes) and ``near``, its nearest pivots in order, for usable vectors."""
    source = vectors.sparkSession.sparkContext.broadcast(pivots)
    kinds = [vectors.schema[c].dataType.simpleString() for c in ("id", "label")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = source.value
        take = min(NEAREST, len(pivots))
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                rows, units = unit_vectors(part["vector"])
                if not len(rows):
                    continue
                likeness = -(_fit(units, pivots.shape[1]) @ pivots.T)
                near = np.argpartition(likeness, take - 1, axis=1)[:, :take]
                near = np.take_along_axis(near, np.argsort(np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * take, pa.int32()), pa.array(near.reshape(-1).astype(np.int32))
                )
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(at), part["label"].take(at), pa.array([u.tobytes() for u in units], pa.binary()), lists],
                    ["id", "label", "unit", "near"],
                )

    return vectors.mapInArrow(run, f"id {kinds[0]}, label {kinds[1]}, unit binary, near array<int>")


def _verify(threshold: float, shared: int):
    """Per vector of a piece: how many others it links with, copies included, and the first vector it is linked to."""

    def run(table: pa.Table) -> pa.Table:
        near = np.array(table["near"].to_pylist())
        pivot, copies = table["pivot"].to_numpy(), table["copies"].to_numpy()
        units = [np.frombuffer(u, np.float64) for u in table["unit"].to_pylist()]
        rows_, roots, counts = [], [], []
        for rows, side in pieces(table):
            vectors = _fit([units[i] for i in rows], len(units[rows[0]]))
            names, place = np.unique(near[rows], return_inverse=True)
            has = np.zeros((len(rows), len(names)), np.float32)
            has[np.arange(len(rows))[:, None], place.reshape(len(rows), -1)] = 1
            earlier = has[:, names < pivot[rows[0]]]
            linked = (has @ has.T >= min(shared, near.shape[1])) & (earlier @ earlier.T == 0)
            linked &= vectors @ vectors.T >= threshold
            if side[-1]:
                linked &= side[:, None] != side
            np.fill_diagonal(linked, False)
            labels = np.arange(len(rows))
            for i in np.flatnonzero(linked.any(axis=1)):
                merge_labels(labels, np.append(np.flatnonzero(linked[i]), i))
            some = np.flatnonzero(linked.any(axis=1))
            rows_.append(rows[some])
            roots.append(rows[labels[some]])
            counts.append((linked[some] @ copies[rows]).astype(np.int64))
        join = lambda x: np.concatenate([np.empty(0, np.int64), *x])
        return pa.table({"a": table["id"].take(join(rows_)), "b": table["id"].take(join(roots)), "n": join(counts)})

    return run


def find_links(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``. ``n_links`` counts the others linked directly, ``component_id`` is
    the smallest key reachable. A vector that is null, zero, of another length, or
    holds null, infinite or undefined numbers has no links. Every row counts by itself: the
    integer ``key`` may repeat, and a group without any key has a null ``component_id``.
    The pivots are drawn from as many vectors as the square root of their number.
    """
    spark = vectors.sparkSession
    row = F.struct(F.col(key).isNull().alias("nameless"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = vectors.select(row.alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).checkpoint()
    kind = rows.schema["id"].dataType.simpleString()
    sample = rows.where("vector is not null").orderBy(F.xxhash64("id"), "id").limit(1 + isqrt(rows.count())).select("vector").toArrow()
    pivots = unit_vectors(sample["vector"].combine_chunks())[1] if sample.num_rows else []
    width = max((len(p) for p in pivots), default=1)
    pivots = thin_out(_fit(pivots or [np.ones(1)], width))

    described = describe(rows.where("label is not null"), pivots).withColumn("copy", F.md5(F.concat(F.col("label").cast("string").cast("binary"), F.lit(b":"), "unit")))
    described = described.checkpoint()
    firsts = described.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = described.select("id", "copy").join(firsts, "copy").select("id", "first", "copies").checkpoint()
    single = described.join(copies.where("id = first").select("id", "copies"), "id")

    index = single.select("id", F.explode("near").alias("pivot"), F.xxhash64("label", "pivot", F.length("unit")).alias("list"))
    met = deal_blocks(index, "list", "id", BLOCK).join(single.select("id", "near", "unit", "copies"), "id")
    found = (
        met.select("task", "piece", "side", "id", "pivot", "near", "unit", "copies")
        .groupBy("task").applyInArrow(_verify(threshold, SHARED), f"a {kind}, b {kind}, n long").checkpoint()
    )
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    components = connected_components(found.select("a", "b")).select(F.col("node").alias("first"), "component")
    own = copies.join(links, "first", "left").join(components, "first", "left")
    return rows.select("id").join(own, "id", "left").select(
        F.col("id.key").alias(key),
        F.coalesce(F.coalesce("others", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "id")["key"].alias("component_id"),
    )
