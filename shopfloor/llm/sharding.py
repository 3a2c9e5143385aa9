"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When a shard
is appended, one row in ``shards + 1`` moves, always into the new shard; nothing
is looked up in a table of ring positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
BLOCK_ROWS = 50_000
#: Most blocks a shard is cut into; with the number of shards it bounds the table of block offsets.
MOST_BLOCKS = 4096


def jump_hash(key: Column, shards: int) -> tuple[Column, Column]:
    """The shard of ``key`` among ``shards``, and its shard after one more is appended.

    The key jumps from shard ``b`` to shard ``floor((b + 1) / u)``, with ``u`` a
    uniform number drawn from the key and ``b``, until it would leave the range.
    The jump that leaves it also tells where the key goes in a larger range. A null
    key hashes like any other value.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")

    def jump(b: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) * F.lit(2.0**-53)
        return F.floor(F.least((b + 1) / u, F.lit(2.0**53)))

    start = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    step = lambda s, _: F.when(
        s["next"] < shards, F.struct(s["next"].alias("at"), jump(s["next"]).alias("next"))
    ).otherwise(s)
    last = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)
    return last["at"].cast("int"), F.when(last["next"] == shards, shards).otherwise(last["at"]).cast("int")


def number_rows(rows: DataFrame, group: str, key: str, out: str) -> DataFrame:
    """Numbers the rows of each ``group`` from 0 without gaps, in column ``out``.

    A group is cut into blocks by a hash of ``key``, so a group with most of the
    rows is numbered by many tasks; each block starts where the blocks before it
    end. A group has as many blocks as its own rows need. The groups must be few and not
    null: their number and ``MOST_BLOCKS`` bound the tables that are broadcast.
    """
    from pyspark.sql import Window as W

    blocks = F.least(F.lit(MOST_BLOCKS), 1 + F.floor(F.col("count") / BLOCK_ROWS))
    needed = rows.groupBy(F.col(group).alias("_g")).count().select("_g", blocks.alias("_blocks"))
    own = F.pmod(F.xxhash64(F.lit("block"), key), F.col("_blocks"))
    rows = rows.join(F.broadcast(needed), F.col(group) == F.col("_g")).withColumn("_block", own).drop("_g", "_blocks")
    sizes = rows.groupBy(F.col(group).alias("_g"), F.col("_block").alias("_b")).count()
    before = W.partitionBy("_g").orderBy("_b").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("_g", "_b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(W.partitionBy(group, "_block").orderBy(key)) - 1
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(starts), (F.col(group) == F.col("_g")) & (F.col("_block") == F.col("_b")))
        .withColumn(out, F.col("_start") + F.col("_place"))
        .drop("_block", "_g", "_b", "_start", "_place")
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Adds ``shard``, ``grown_shard`` (the shard once one more is appended) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows with equal keys,
    nulls included, share a shard and are numbered in any order.
    """
    shard, grown = jump_hash(F.col(key), shards)
    return number_rows(docs.withColumn("shard", shard).withColumn("grown_shard", grown), "shard", key, "slot")
