"""Groups of linked rows: comparison within large groups by blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one comparison task receives, about.
TASK_ROWS = 20_000


def deal_blocks(rows: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deals the rows of each ``group`` so that any two of them meet in a piece of bounded size.

    A group of more than ``block`` rows is cut into blocks by a hash of ``key``, and
    every pair of blocks is a piece. Adds ``piece`` (a hash of group and pair), ``side`` (0
    or 1: the row's block in the pair; rows of a pair of equal blocks have 0) and ``task``,
    which gathers small pieces. Groups of one row are left out: they have nothing to
    compare. ``rows`` is read twice.
    """
    sizes = rows.groupBy(group).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block)
    own = F.pmod(F.xxhash64(F.lit("block"), key), F.col("_n"))
    out = (
        rows.join(sizes, group)
        .withColumn("_n", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
        .withColumn("piece", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
    )
    tasks = max(1, rows.count() // TASK_ROWS) * 4
    return out.withColumn("task", F.pmod("piece", F.lit(tasks))).drop("count", "_n", "_own", "_other")


def pieces(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of each piece of a task and their sides."""
    piece, side = table["piece"].to_numpy(), table["side"].to_numpy()
    order = np.lexsort((side, piece))
    for rows in np.split(order, np.flatnonzero(np.diff(piece[order])) + 1):
        yield rows, side[rows]


def merge_labels(labels: np.ndarray, linked: np.ndarray) -> None:
    """Gives all rows that share a label with a row of ``linked`` the least of these labels."""
    own = np.unique(labels[linked])
    if len(own) > 1:
        labels[np.isin(labels, own)] = own[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked to, for all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands the least
    node around it first to its larger and then to its smaller neighbours. The number
    of rounds grows with the logarithm of the number of nodes. Each step is a partial
    minimum and a join, and its result is cut off with a checkpoint.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            around = around.union(edges.select(F.col("b"), F.col("a")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = around.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return moved.where("a > b").distinct()

    state: Column = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)))
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = edges.agg(state).first()
    while before[0][0]:
        edges = star(star(edges, True), False).checkpoint()
        now = edges.agg(state).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
