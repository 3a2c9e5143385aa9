"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Each task holds a block of rows by dimension. For an anchor it reads the dimensions in
which the anchor is largest first. After each few of them, the least and greatest
values in the rest bound what every row can still gain, and rows that can't be among the answers
any more are dropped. The rows that stay are scored in full. Scores are inner products of
integers, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.vectors import blocks_of, first_rows, in_block, in_every_block, matrix, usable

#: Rows and anchors of a block.
BLOCK_ROWS, ANCHOR_ROWS = 8_000, 8_000
#: Dimensions read between two prunings.
STEP = 8


class Columns:
    """A block of rows by dimension, with the bounds of each."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]], take: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the ``take`` highest scores within each window, ties included, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort((anchor * self.least, anchor * self.most), axis=0)[:, order]
        rest = ends.sum(axis=1)
        score = np.zeros(len(rows), np.int64)
        for begin in range(0, len(order), STEP):
            now = order[begin : begin + STEP]
            score = score + anchor[now] @ self.values[now[:, None], rows]
            rest = rest - ends[:, begin : begin + STEP].sum(axis=1)
            low, high = score + rest[0], score + rest[1]
            open_ = np.zeros(len(rows), bool)
            for floor, ceiling in windows:
                sure = low[(low >= floor) & (high <= ceiling)]
                if len(sure) >= take:
                    floor = max(floor, np.partition(sure, len(sure) - take)[len(sure) - take])
                open_ |= (high >= floor) & (low <= ceiling)
            rows, score = rows[open_], score[open_]
            if not len(rows):
                break
        return rows, score


EVERY = [(-(2**62), 2**62)]


def _positives(take: int):
    """For the anchors of a block: the rows of their label with the highest scores."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if rows.num_rows and anchors.num_rows:
            block, ids = Columns(matrix(rows["vector"])), rows["id"].to_numpy()
            labels = np.array(rows["label"].to_pylist(), object)
            for name, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"])):
                at, score = block.best(vector, np.flatnonzero((labels == label) & (ids != name)), EVERY, take)
                at, score = (x[np.lexsort((ids[at], -score))[:take]] for x in (at, score))
                out[0].append(np.full(len(at), name))
                out[1].append(ids[at])
                out[2].append(score)
        return pa.table({c: np.concatenate([np.empty(0, np.int64), *x]) for c, x in zip(("anchor", "id", "score"), out)})

    return run


def _negatives(take: int, low: int, high: int):
    """For each positive of the anchors of a block: the rows of other labels with the highest scores in its window."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if rows.num_rows and anchors.num_rows:
            block, ids = Columns(matrix(rows["vector"])), rows["id"].to_numpy()
            labels = np.array(rows["label"].to_pylist(), object)
            for name, label, vector, positives in zip(
                anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"]), anchors["positives"].to_pylist()
            ):
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                at, score = block.best(vector, np.flatnonzero(labels != label), windows, take)
                order = np.lexsort((ids[at], -score))
                at, score = at[order], score[order]
                for positive, (floor, ceiling) in zip(positives, windows):
                    own = np.flatnonzero((score >= floor) & (score <= ceiling))[:take]
                    for column, values in zip(out, (np.full(len(own), name), np.full(len(own), positive["id"]), ids[at[own]], score[own])):
                        column.append(values)
        return pa.table({c: np.concatenate([np.empty(0, np.int64), *x]) for c, x in zip(("anchor", "positive", "id", "score"), out)})

    return run


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The positives of an anchor are the ``positives`` other rows of its label that score
    highest. For each of them, the negatives are the ``negatives`` highest scores among
    rows of other labels that lie within ``window`` percent of the positive's score. Ties go to the
    smaller key. The score is the inner product of the vectors after each component is
    multiplied by ``scale`` and rounded down.

    ``anchors`` has the columns of ``vectors``: an integer ``key``, ``label`` and the array
    ``vector``; others are ignored. Rows without a key or label take no part, nor do vectors that are
    null or hold null, infinite or undefined numbers. Vectors are compared with those of
    their length only, repeated rows count once, and scores must fit a long.
    """

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
        rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))).distinct()

    rows, asking = prepare(vectors).checkpoint(), prepare(anchors).checkpoint()
    blocks, parts = blocks_of(rows.count(), BLOCK_ROWS), blocks_of(asking.count(), ANCHOR_ROWS)
    where = ["block", "part", "width"]
    width = F.size("vector").alias("width")
    index = rows.select("*", width, in_block("id", blocks).alias("block")).withColumn("part", in_every_block(parts)).groupBy(where)

    def meet(asking: DataFrame, look, schema: str) -> DataFrame:
        asking = asking.select("*", width, in_block("id", parts).alias("part")).withColumn("block", in_every_block(blocks))
        return index.cogroup(asking.groupBy(where)).applyInArrow(look, schema)

    best = ["anchor"], [F.desc("score"), "id"]
    near = first_rows(meet(asking, _positives(positives), "anchor long, id long, score long"), *best, positives)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")).checkpoint()
    found = meet(asking.join(near, "id"), _negatives(negatives, *window), "anchor long, positive long, id long, score long")
    found = first_rows(found, ["anchor", "positive"], best[1], negatives)
    scores = near.select(F.col("id").alias("anchor"), F.explode("positives").alias("p")).select("anchor", F.col("p.id").alias("positive"), F.col("p.score").alias("positive_score"))
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
