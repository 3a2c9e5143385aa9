"""What differs between two versions of a table.

Rows are compared as multisets by hashes, so row order doesn't matter, repeated rows count
each time, and NULL equals NULL. The hashes of a group add up in the tasks before
anything is shuffled: comparing two tables by day moves one row per day and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that tells a NULL in one column from a NULL in another."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def differing_groups(old: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Values of column ``group``, NULL included, whose rows are not the same in both tables."""
    signed = [
        df.select(F.col(group), F.lit(sign).alias("_sign"), row_hash(new.columns).alias("_hash"))
        for df, sign in ((old.select(new.columns), -1), (new, 1))
    ]
    halves = F.shiftrightunsigned("_hash", 32), F.col("_hash").bitwiseAND(0xFFFFFFFF)  # so that no sum overflows
    sums = signed[0].unionByName(signed[1]).groupBy(group).agg(
        F.sum("_sign").alias("_rows"), *(F.sum(F.col("_sign") * h).alias(f"_half{i}") for i, h in enumerate(halves))
    )
    return sums.where("_rows != 0 or _half0 != 0 or _half1 != 0").select(group)


def semi_join(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose key is in the one column of ``keys``, NULL equal to NULL."""
    key, = keys.columns
    return df.join(keys.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), how)


def changed_keys(old: DataFrame, new: DataFrame, key: str, within: str | None = None) -> DataFrame:
    """Values of ``key`` with a row that only one of the tables has, or has more often.

    With ``within``, only groups of that column that differ as a whole are compared row
    by row; choose one that keeps what changed together, such as the day.
    """
    if within is not None:
        groups = differing_groups(old, new, within)
        old, new = semi_join(old, groups), semi_join(new, groups)
    return differing_groups(old, new, key)
