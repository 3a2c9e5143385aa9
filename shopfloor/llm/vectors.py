"""Vectors as rows of numpy matrices, and query vectors that meet all others block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array holds numbers only: not null or empty, no component null, infinite or undefined."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def by_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the arrays of each length."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(size):
        rows = np.flatnonzero(size == width)
        yield rows, matrix(column.take(pa.array(rows)))


def blocks_of(rows: int, most: int) -> int:
    """How many blocks of ``most`` rows, about, hold ``rows`` rows."""
    return max(1, -(-rows // most))


def in_block(key: str, blocks: int) -> Column:
    """The block of a row, by a hash of its key."""
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks)).cast("int")


def in_every_block(blocks: int) -> Column:
    """Repeats a row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def first_rows(found: DataFrame, group: list[str], order: list[Column | str], most: int, rank: str = "rank") -> DataFrame:
    """The first ``most`` rows of each group, numbered from 1. Tasks drop the others before the shuffle."""
    numbered = found.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return numbered.where(F.col(rank) <= most)
