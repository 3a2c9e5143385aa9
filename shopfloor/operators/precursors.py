"""Sequences of stop reasons that announce long breakdowns.

The stops of a machine in the hours before a failure are its lead-up. Frequent sequences
are mined with PrefixSpan from the lead-ups of long breakdowns, which are few, and then
counted in those of all short failures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.operators.standstills import MICROS_PER_MINUTE, failure_standstills

#: Hours of a lead-up.
HOURS = 24
#: Lead-ups whose patterns are looked up at a time.
LOOKUP_ROWS = 1_000


def lead_ups(log: DataFrame, failures: DataFrame, hours: int = HOURS) -> DataFrame:
    """``failures`` with ``steps``: the reasons of the machine's stops in the hours before, in order.

    Stops that begin at the same time are one step; repeated log rows count once. Each stop goes
    to its own day and those that its hours reach, and a failure looks through the stops of
    its machine and day. So a machine with very many stops is spread out, and a lead-up is
    never written or sorted stop by stop.
    """
    span = F.expr(f"interval {hours} hours")
    reached = F.array(*(F.date_add(F.to_date("stopped_at"), d) for d in range(-(-hours // 24) + 1)))
    stops = log.where("machine_id is not null and reason_id is not null").select(
        "machine_id", F.explode(reached).alias("_day"), F.col("stopped_at").alias("_at"), "reason_id"
    )
    times = stops.repartition("machine_id", "_day").groupBy("machine_id", "_day", "_at").agg(F.sort_array(F.collect_set("reason_id")).alias("_reasons"))
    days = times.groupBy("machine_id", "_day").agg(F.sort_array(F.collect_list(F.struct("_at", "_reasons"))).alias("_stops"))
    before = F.filter("_stops", lambda s: (s["_at"] < F.col("stopped_at")) & (s["_at"] >= F.col("stopped_at") - span))
    found = failures.withColumn("_day", F.to_date("stopped_at")).join(days, ["machine_id", "_day"], "left")
    return found.select(*failures.columns, F.coalesce(before["_reasons"], F.array()).alias("steps"))


def frequent_patterns(steps: DataFrame, least: int) -> DataFrame:
    """``pattern``, one reason after the other, and ``freq``, in how many of ``steps`` it occurs, ``least`` or more."""
    rows = steps.count()
    if rows < least:
        return steps.sparkSession.createDataFrame([], "pattern array<string>, freq long")
    longest = steps.agg(F.max(F.size("steps"))).first()[0]
    miner = PrefixSpan(minSupport=(least - 0.5) / rows, maxPatternLength=max(1, longest), sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(steps.select("steps"))
    single = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
    return single.select(F.flatten("sequence").alias("pattern"), "freq")


def containing(patterns: list[tuple[str, ...]], steps: list[list[list[str]]]) -> np.ndarray:
    """How many of ``steps`` contain each pattern.

    For every lead-up, place and reason a table tells the next step with this reason. Each
    pattern goes on from where its beginning first ends, for all lead-ups at once.
    """
    number = {reason: i for i, reason in enumerate(sorted({r for p in patterns for r in p}))}
    longest = max(map(len, steps), default=0)
    following = np.full((len(steps), longest + 2, len(number)), longest + 1, np.int32)
    for row, lead_up in enumerate(steps):
        for place, reasons in enumerate(lead_up):
            for reason in reasons:
                if reason in number:
                    following[row, place, number[reason]] = place + 1
    following = np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1]
    rows, ends = np.arange(len(steps)), {(): np.zeros(len(steps), np.int32)}

    def end(pattern: tuple[str, ...]) -> np.ndarray:
        if pattern not in ends:
            ends[pattern] = following[rows, end(pattern[:-1]), number[pattern[-1]]]
        return ends[pattern]

    return np.array([(end(p) <= longest).sum() for p in patterns], np.int64)


def count_patterns(steps: DataFrame, patterns: list[tuple[str, ...]]) -> DataFrame:
    """``pattern`` and ``n``, how many of ``steps`` contain it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(patterns), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, LOOKUP_ROWS):
                total += containing(patterns, batch["steps"].slice(begin, LOOKUP_ROWS).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.list_(pa.string())), pa.array(total)], ["pattern", "n"])

    return steps.select("steps").mapInArrow(run, "pattern array<string>, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def stops_before_breakdown(
    log: DataFrame, reasons: DataFrame, minutes: int = 120, least: int = 20, share: float = 0.1, hours: int = HOURS
) -> DataFrame:
    """Reason sequences in the lead-ups of many breakdowns, and how much rarer they are before short failures.

    A breakdown is an unplanned standstill of ``minutes`` or more. A pattern is reported
    when at least ``least`` breakdowns, and ``share`` of all, have it in their lead-up: other stops may
    lie between its stops, which begin one after the other. ``lift`` divides its share of the
    breakdowns by its share of the short failures, NULL if none of these has it. The
    patterns are few, as each needs its share of all breakdowns; they are sent to every task.
    """
    failures = failure_standstills(log, reasons).select(
        "machine_id", "stopped_at",
        (cal.micros_between(F.col("stopped_at"), F.col("restarted_at")) >= minutes * MICROS_PER_MINUTE).alias("long"),
    ).checkpoint()
    sizes = dict(map(tuple, failures.groupBy("long").count().collect()))
    breakdowns, short = sizes.get(True, 0), sizes.get(False, 0)
    need = max(least, int(np.ceil(round(share * breakdowns, 6))))
    # Mining reads its lead-ups several times; those of the many short failures are read once and never stored.
    found = frequent_patterns(lead_ups(log, failures.where("long"), hours).select("steps").checkpoint(), need).checkpoint()
    patterns = [tuple(r.pattern) for r in found.select("pattern").collect()]
    others = count_patterns(lead_ups(log, failures.where("not long"), hours), patterns)
    counted = found.join(others, "pattern", "left").select(
        "pattern", F.col("freq").alias("breakdowns"), F.coalesce("n", F.lit(0)).cast("long").alias("short_failures")
    )
    lift = (F.col("breakdowns") / breakdowns) / (F.col("short_failures") / max(short, 1)) if breakdowns else F.lit(None).cast("double")
    return counted.withColumn("lift", F.when(F.col("short_failures") > 0, lift))
