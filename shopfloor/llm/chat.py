"""Chat logs: drop the snapshots that a longer log contains, then render the rest.

A chat service that logs a conversation after every reply stores each prefix of it
as a conversation of its own. Every turn gets a hash of itself and all turns
before it; a conversation whose last hash equals a hash inside a longer one is a
snapshot of that one. Only hashes are compared, so the work is linear in the number
of turns however many conversations begin alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Turns of a conversation in one rendered part; longer conversations have several.
PART_TURNS = 256


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``turn``, ``role`` and ``text``, with rows that repeat a turn in full merged.

    A null turn number sorts first; null roles and texts count as empty.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return (
        turns.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id", F.floor(turn / PART_TURNS).alias("part"), turn.alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
    )


def prefix_hashes(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``h1`` and ``h2``: 128 bits that stand for all turns up to this one.

    Turns are ordered by number, role and text. The hash of a prefix is the
    exclusive or of the hashes of its turns with their places, so the parts of a
    long conversation are hashed apart and then put together.
    """
    sizes = rows.groupBy("conv_id", "part").count()
    before = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = W.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    placed = (
        rows.withColumn("nth", F.row_number().over(inside))
        .join(sizes, ["conv_id", "part"])
        .withColumn("place", F.col("start") + F.col("nth"))
        .withColumn("own1", F.xxhash64("place", "role", "text"))
        .withColumn("own2", F.xxhash64(F.lit("second"), "text", "role", "place"))
    )
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("own1").alias("p1"), F.bit_xor("own2").alias("p2"))
    parts = parts.select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(p).over(before), F.lit(0)).alias(p) for p in ("p1", "p2"))
    )
    running = inside.rowsBetween(W.unboundedPreceding, 0)
    return placed.join(parts, ["conv_id", "part"]).select(
        "conv_id", "place",
        F.col("p1").bitwiseXOR(F.bit_xor("own1").over(running)).alias("h1"),
        F.col("p2").bitwiseXOR(F.bit_xor("own2").over(running)).alias("h2"),
    )


def longest_conversations(hashes: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that is not a prefix of a longer one; of equal ones the smallest id.

    Equal ends are merged before the anti-join, so each side has a key once even
    when most conversations begin, or are, the same.
    """
    key = ["place", "h1", "h2"]
    ends = hashes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    inner = hashes.select("conv_id", *key).join(ends.select("conv_id", "place"), ["conv_id", "place"], "left_anti")
    return ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id")).join(
        inner.select(*key).distinct(), key, "left_anti"
    ).select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``chat``: the turns in order between role and end marks.

    Marks inside a turn's own text are broken by a space. ``part`` numbers pieces of
    at most ``PART_TURNS`` turn numbers; joined by ``part`` they are the conversation.
    """
    own = F.replace("text", F.lit("<|im_"), F.lit("<| im_"))
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), own, F.lit("<|im_end|>\n"))
    return (
        turns.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("chat"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """Renders the conversations of ``turns`` that no longer one begins with; see ``render`` for the columns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversation_turns(turns)
    kept = longest_conversations(prefix_hashes(rows).checkpoint())
    return render(rows.join(kept, "conv_id", "left_semi"))
