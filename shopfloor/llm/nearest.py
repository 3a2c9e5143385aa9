"""Approximate nearest neighbours by projections on few random directions.

A projection on normally distributed directions keeps distances on average: the squared
distance of two projected vectors, divided by their true one, follows the chi-square
distribution. A k-d tree divides the projected space into cells. A query first looks
into its own cell, then into all cells that can hold a nearer vector, and verifies the
vectors there in the order of their projected distance. It stops as soon as a vector
nearer than the ones in hand would, but for a chance of ``MISSED``, have come by already.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.vectors import blocks_of, by_width, first_rows, in_block, in_every_block, matrix, usable

#: Directions of the projection, an even number.
DIRECTIONS = 10
#: Chance to pass over a vector as near as the last one found.
MISSED = 0.03
#: Vectors of a cell, and queries, that one task compares at a time.
CELL_ROWS, QUERY_ROWS = 8_000, 8_000
#: Vectors that the tree is fitted on at most.
SAMPLE = 20_000
#: Vectors verified between two tests.
STEP = 512


def chi_square_limit(missed: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of an even degree of freedom exceeds with this chance."""

    def above(x: float) -> float:
        term = total = 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        return exp(-x / 2) * total

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > missed else (low, middle)
    return high


@lru_cache
def directions(width: int) -> np.ndarray:
    """The random directions for vectors of this length, the same in every task."""
    return np.random.default_rng(width).normal(size=(width, DIRECTIONS))


class Tree:
    """Halves the space ``depth`` times, each part at the median of its points' widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.dimension, self.cut = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        parts = [(points, np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))]
        for node in range(2**depth - 1):
            own, low, high = parts[node]
            if len(own):
                self.dimension[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.dimension[node]])
            at, cut = self.dimension[node], self.cut[node]
            left, right = high.copy(), low.copy()
            left[at], right[at] = cut, cut
            parts += [(own[own[:, at] < cut], low, left), (own[own[:, at] >= cut], right, high)]
        self.low, self.high = (np.array([p[i] for p in parts[2**depth - 1 :]]) for i in (1, 2))

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), int)
        while len(node) and node[0] < len(self.cut):
            right = points[np.arange(len(points)), self.dimension[node]] >= self.cut[node]
            node = 2 * node + 1 + right
        return node - len(self.cut)

    def cells_within(self, point: np.ndarray, square: float) -> np.ndarray:
        """Cells that hold places up to this squared distance from the point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap * gap).sum(axis=1) <= square)


def fit_tree(points: DataFrame, rows: int) -> Tree:
    """A tree with cells of about ``CELL_ROWS`` of the ``rows`` points, fitted on up to ``SAMPLE`` of them."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    projected = [v @ directions(v.shape[1]) for _, v in by_width(sample)]
    halves = min(blocks_of(rows, CELL_ROWS), SAMPLE // 16) - 1
    return Tree(np.concatenate([np.empty((0, DIRECTIONS)), *projected]), halves.bit_length())


def _look(answers: int, limit: float):
    """For the queries of a cell: the nearest of its vectors, up to ``answers``."""

    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"same": [], "id": [], "distance": []}
        if points.num_rows and queries.num_rows:
            ids, vectors, asked = points["id"].to_numpy(), matrix(points["vector"]), matrix(queries["vector"])
            basis = directions(vectors.shape[1])
            projected, places = vectors @ basis, asked @ basis
            for query, vector, place, bound in zip(queries["same"].to_pylist(), asked, places, queries["bound"].to_numpy()):
                gap = projected - place
                gap = (gap * gap).sum(axis=1)
                order = np.argsort(gap)
                best, names = np.empty(0), np.empty(0, ids.dtype)
                for begin in range(0, len(order), STEP):
                    if gap[order[begin]] > limit * bound * bound:
                        break
                    rows = order[begin : begin + STEP]
                    apart = vectors[rows] - vector
                    best = np.concatenate((best, np.sqrt((apart * apart).sum(axis=1))))
                    names = np.concatenate((names, ids[rows]))
                    keep = np.lexsort((names, best))[:answers]
                    best, names = best[keep], names[keep]
                    if len(best) == answers:
                        bound = min(bound, best[-1])
                out["same"] += [query] * len(best)
                out["id"].append(names)
                out["distance"].append(best)
        join = lambda x, kind: np.concatenate([np.empty(0, kind), *x])
        return pa.table({
            "same": pa.array(out["same"], pa.string()), "id": join(out["id"], np.int64), "distance": join(out["distance"], float),
        })

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``: ``query_id``, ``rank``, ``key`` and ``score``.

    ``score`` is the Euclidean distance; of equally near vectors the one with the smaller
    key comes first. Both tables have an integer ``key`` and the array ``vector``; other
    columns are ignored. A row is never its own answer, nor is another row with its key. Rows
    without a key, zero vectors and those that are null or hold null, infinite or
    undefined numbers take no part, and vectors are compared with those of their
    length only. Repeated rows count once, and queries that share a key are answered together. Of equal vectors only those with the
    smallest keys can be answers, so others are not compared.
    """
    answers, limit = k + 1, chi_square_limit(MISSED)

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & usable("vector")).where(F.exists("vector", lambda x: x != 0))
        hashes = F.xxhash64("vector"), F.xxhash64(F.lit("second"), "vector")
        return rows.withColumn("same", F.concat_ws(":", *hashes)).dropDuplicates(["id", "same"])

    points = first_rows(prepare(vectors), ["same"], ["id"], answers).select("id", "vector").checkpoint()
    asked = prepare(queries).checkpoint()
    distinct = asked.groupBy("same").agg(F.min_by("vector", "id").alias("vector")).checkpoint()
    n, m = points.count(), distinct.count()
    tree = fit_tree(points, n)
    blocks, parts = blocks_of(n, CELL_ROWS * len(tree.low)), blocks_of(m, QUERY_ROWS)
    source = vectors.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def cell(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), np.int32)
        for rows, own in by_width(column):
            out[rows] = source.value.cell(own @ directions(own.shape[1]))
        return pa.array(out)

    @F.arrow_udf("array<int>")
    def reach(column: pa.Array, bound: pa.Array) -> pa.Array:
        bound, out = bound.to_numpy(zero_copy_only=False), [None] * len(column)
        for rows, own in by_width(column):
            for row, place in zip(rows, own @ directions(own.shape[1])):
                out[row] = source.value.cells_within(place, limit * bound[row] ** 2).astype(np.int32)
        return pa.array(out, pa.list_(pa.int32()))

    where = ["cell", "block", "part", "width"]
    width = F.size("vector").alias("width")
    index = points.select("id", "vector", width, cell("vector").alias("cell"), in_block("id", blocks).alias("block"))
    index = index.withColumn("part", in_every_block(parts)).groupBy(where)

    def visit(asking: DataFrame) -> DataFrame:
        asking = asking.select("same", "vector", "bound", "cell", width, in_block("same", parts).alias("part"))
        asking = asking.withColumn("block", in_every_block(blocks)).groupBy(where)
        return index.cogroup(asking).applyInArrow(_look(answers, limit), "same string, id long, distance double")

    own = distinct.withColumns({"bound": F.lit(float("inf")), "cell": cell("vector")})
    near = first_rows(visit(own), ["same"], ["distance", "id"], answers).checkpoint()
    bound = near.where(F.col("rank") == answers).select("same", F.col("distance").alias("bound"))
    wide = own.drop("bound").join(bound, "same", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    others = wide.withColumn("home", F.col("cell")).withColumn("cell", F.explode(reach("vector", "bound"))).where("cell != home")
    found = first_rows(near.drop("rank").union(visit(others)), ["same"], ["distance", "id"], answers)

    named = found.drop("rank").join(asked.select("same", F.col("id").alias("query_id")), "same")
    named = first_rows(named.where("id != query_id"), ["query_id"], ["distance", "id"], k)
    return named.select("query_id", "rank", F.col("id").alias(key), F.col("distance").alias("score"))
