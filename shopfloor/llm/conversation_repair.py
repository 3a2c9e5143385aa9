"""Repairs chat logs with missing, repeated, empty or mislabelled turns at the least cost.

A sound conversation has turns of ``user`` and ``assistant`` by turns, after at most one
of ``system``. A state says where in this pattern a conversation stands, so each turn of a
log is a step between four states, with the cheapest edits that make it. The best way
through all steps is found by dividing: the costs to reach each state in the middle from
the front meet the costs to get on from there to the end, the best crossing is fixed, and
both halves are solved alike. Only the costs at one place are held at a time.

A long log is cut into chunks, and a whole chunk is a step between states too. So the
same search first fixes the states between the chunks and then runs inside each
chunk, wherever it lies.

Edits are written as letters: ``K`` keeps a turn, ``R`` gives it another role, ``D`` deletes
it, and ``I`` inserts an empty turn.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with this initial of its role, for each state before it.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns of a log in one chunk are at most 2 to the power of this.
CHUNK_BITS = 13
#: White space at the end of a text that does not count as its last character.
BLANKS = " \t\n\x0b\x0c\r"

#: Cheapest cost of each possible pair of states before and after, and what orders the edits of equal cost.
Step = dict[tuple[int, int], tuple[int, Any]]


def _other(state: int) -> int:
    """The state after an inserted turn or one with a new role."""
    return ASSISTANT if state == USER else USER


@lru_cache
def turn_step(role: str, fault: str) -> Step:
    """The cheapest edits for a turn, inserted turns before it included; ``role`` is an initial.

    More than two inserted turns in a row only lead back to a state reached before.
    """
    step: Step = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for before in range(4):
        state, cost, letters = before, 0, ""
        for _ in range(3):
            ways = [(state, DELETE, "D")]
            if fault in ("", "truncated"):
                ways.append((_other(state), REROLE + extra, "R"))
                if role in FOLLOWS[state]:
                    ways.append((FOLLOWS[state][role], extra, "K"))
            for after, price, letter in ways:
                way = (cost + price, letters + letter)
                step[before, after] = min(way, step.get((before, after), way))
            state, cost, letters = _other(state), cost + INSERT, letters + "I"
    return step


#: Turns inserted at the end so that an answer comes last.
END: Step = {(START, START): (0, ""), (SYSTEM, ASSISTANT): (2 * INSERT, "II"), (USER, ASSISTANT): (INSERT, "I"), (ASSISTANT, ASSISTANT): (0, "")}


def forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """Per state reachable from ``start``: the least cost, and the rank of its edits among those of all states.

    Edits that lead to different states differ within the turns passed so far, so
    their alphabetical order holds whatever follows.
    """
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for (before, after), (price, letters) in step.items():
            if before in reached:
                cost, rank = reached[before]
                way = (cost + price, rank, letters)
                best[after] = min(way, best.get(after, way))
        ranks = sorted(way[1:] for way in best.values())
        reached = {state: (way[0], ranks.index(way[1:])) for state, way in best.items()}
    return reached


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """Per state from which ``end`` can be reached: the least cost."""
    left = {end: 0}
    for step in reversed(steps):
        now: dict[int, int] = {}
        for (before, after), (price, _) in step.items():
            if after in left:
                now[before] = min(price + left[after], now.get(before, price + left[after]))
        left = now
    return left


def path(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the cheapest way, of equal ones the alphabetically first."""
    if len(steps) == 1:
        return [end]
    half = len(steps) // 2
    left = backward(steps[half:], end)
    _, _, middle = min((c + left[s], rank, s) for s, (c, rank) in forward(steps[:half], start).items() if s in left)
    return path(steps[:half], start, middle) + path(steps[half:], middle, end)


@lru_cache(50_000)
def _chunk_step(kinds: tuple[str, ...]) -> list[tuple[int, int, int, int]]:
    steps = [turn_step(k[:1], k[1:]) for k in kinds]
    return [(a, b, cost, rank) for a in range(4) for b, (cost, rank) in forward(steps, a).items()]


@lru_cache(50_000)
def _chunk_edits(kinds: tuple[str, ...], before: int, after: int, last: bool) -> list[tuple[str, list[str | None]]]:
    steps = [turn_step(k[:1], k[1:]) for k in kinds] + [END] * last
    out, state = [], before
    for step, following in zip(steps, path(steps, before, after)):
        letters, roles = step[state, following][1], []
        for letter in letters:
            if letter in "IR":
                state = _other(state)
            if letter != "D":
                roles.append(None if letter == "K" else ROLES[state])
        out.append((letters, roles))
        state = following
    if last:
        (a, b), (c, d) = out[-2:]
        out[-2:] = [(a + c, b + d)]
    return out


def _crossings(chunks: list) -> list[tuple[int, int]]:
    """The states around each chunk of a log, its closing turns included in the last one."""
    steps = [{(s["before"], s["after"]): (s["cost"], s["rank"]) for s in chunk} for chunk in chunks] + [END]
    ends = forward(steps, START)
    states = path(steps, START, min(ends, key=ends.get))
    states[-2:] = states[-1:]
    return list(zip([START, *states], states))


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, which orders those of a log, ``chunk``, and ``fault``: blank, duplicate, truncated or empty.

    Turns are ordered by number (null first), role and text; null roles and texts
    count as a space. A duplicate has the role and text of an earlier turn; a truncated turn
    does not end in ``.``, ``!`` or ``?``. Rows without a ``conv_id`` are left out.
    """
    order = ["conv_id", "turn", "role", "text", "_row"]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    said = [F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit("second"), "text", "role").alias("h2")]
    firsts = rows.select("conv_id", "place", *said).groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("place"))
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(end == "", "blank").when(F.col("_first").isNull(), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return rows.join(firsts.select("place", F.lit(True).alias("_first")), "place", "left").select(
        *rows.columns, F.shiftright("place", CHUNK_BITS).alias("chunk"), fault.alias("fault")
    )


def repair(turns: DataFrame) -> DataFrame:
    """``find_faults`` of the turns, with the edits that repair each log at the least cost.

    Keeping a turn is free, a new role costs 2, a deletion 3, an inserted turn 2, and every
    truncated turn that stays 1. Blank and duplicate turns are always deleted. Of equally
    cheap repairs the one whose letters come first in the alphabet counts. Adds ``edits``,
    the letters for this turn, ``cost``, ``repaired``, the turns (role and text) that take its place,
    and ``jump``: whether its role could not follow that of the turn before.
    """
    summary = F.udf(lambda kinds: _chunk_step(tuple(kinds)), "array<struct<before int, after int, cost long, rank int>>", useArrow=True)
    cross = F.udf(_crossings, "array<struct<before int, after int>>", useArrow=True)
    edit = F.udf(lambda kinds, *at: _chunk_edits(tuple(kinds), *at), "array<struct<edits string, roles array<string>>>", useArrow=True)

    rows = find_faults(turns).checkpoint()
    kind = F.struct("place", F.concat(F.rpad(F.left("role", F.lit(1)), 1, " "), "fault").alias("kind"))
    chunks = rows.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list(kind)).alias("kinds"))
    chunks = chunks.select("conv_id", "chunk", F.col("kinds.place").alias("places"), F.col("kinds.kind").alias("kinds")).checkpoint()

    steps = chunks.select("conv_id", "chunk", summary("kinds").alias("step"), F.element_at("kinds", -1).alias("kind"))
    logs = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "kind", "step"))).alias("chunks"))
    logs = logs.select("conv_id", "chunks", cross("chunks.step").alias("states"))
    crossings = logs.select("conv_id", F.posexplode(F.arrays_zip("chunks", "states")).alias("nth", "at"), F.size("chunks").alias("n"), "chunks").select(
        "conv_id", "at.chunks.chunk", "at.states.*", (F.col("nth") == F.col("n") - 1).alias("last"),
        F.when(F.col("nth") > 0, F.col("chunks.kind")[F.col("nth") - 1]).alias("previous"),
    )
    edits = chunks.join(crossings, ["conv_id", "chunk"]).select(
        F.explode(F.arrays_zip(
            "places", F.concat(F.array("previous"), F.slice("kinds", 1, F.size("kinds") - 1)).alias("previous"),
            edit("kinds", "before", "after", "last").alias("own"),
        )).alias("e")
    ).select(F.col("e.places").alias("place"), "e.previous", "e.own.*")

    count = lambda letter: F.length("edits") - F.length(F.replace("edits", F.lit(letter), F.lit("")))
    stays = (F.col("fault") == "truncated") & (count("D") == 0)
    pair = F.concat(F.left("previous", F.lit(1)), F.left("role", F.lit(1)))
    return rows.join(edits, "place").select(
        *rows.columns, "edits",
        (count("R") * REROLE + count("D") * DELETE + count("I") * INSERT + F.when(stays, TRUNCATED).otherwise(0)).alias("cost"),
        _replacements().alias("repaired"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("jump"),
    )


def _replacements() -> Column:
    """The turns that the edits make of a turn. One that is kept or gets a new role has its text, inserted ones none."""
    letters = F.filter(F.split("edits", ""), lambda x: x.isin("K", "R", "I"))
    return F.zip_with(letters, "roles", lambda letter, role: F.struct(
        F.coalesce(role, "role").alias("role"), F.when(letter == "I", "").otherwise(F.col("text")).alias("text")
    ))


def report(repaired: DataFrame) -> DataFrame:
    """Per ``conv_id`` of a repaired table: faults, cost, ``audit`` (all edits in order) and ``chat``, the repaired ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the first and the last one. A log
    without remaining turns has an empty ``chat``.
    """
    lines = F.transform("repaired", lambda x: F.concat_ws(":", x["role"], x["text"]))
    in_order = lambda of, by: F.sort_array(F.collect_list(F.struct(by, of.alias("it"))))["it"]
    number = lambda fault: F.count_if(F.col("fault") == fault)
    counts = {"blank": number("blank"), "duplicate": number("duplicate"), "truncated": number("truncated"), "illegal": F.count_if("jump"), "cost": F.sum("cost")}
    chunks = repaired.groupBy("conv_id", "chunk").agg(
        *(c.alias(name) for name, c in counts.items()),
        F.array_join(in_order(F.col("edits"), "place"), "").alias("audit"), F.flatten(in_order(lines, "place")).alias("lines"),
    ).withColumn("chat", F.when(F.size("lines") > 0, F.array_join("lines", "\n")))
    logs = chunks.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.array_join(in_order(F.col("audit"), "chunk"), "").alias("audit"),
        F.array_join(in_order(F.col("chat"), "chunk"), "\n").alias("chat"),
    )
    numbers = repaired.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    return numbers.join(logs, "conv_id")
