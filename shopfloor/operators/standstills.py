"""Standstills by the clock, from the stop log of the machine controllers.

A log row says that its machine stood from ``stopped_at`` to ``restarted_at``. Rows
without a machine or with a restart that is missing or not after the stop say nothing
and are left out. Stops that overlap or touch are one standstill, so no minute of a
machine counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.operators.downtime import failure_flags

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def merge_stops(log: DataFrame) -> DataFrame:
    """One row per standstill: machine, start, end, distinct stops, end of the one before.

    A stop opens a standstill when it begins after all earlier stops of the machine
    have ended. The stops are sorted once, by machine and day, and each day learns from one
    row per earlier day what was still open, so a machine with very many stops is
    spread over the tasks.
    """
    keys = ["machine_id", "_day"]
    stops = log.where("machine_id is not null and restarted_at > stopped_at").select(
        "machine_id", "stop_id", "stopped_at", "restarted_at", F.to_date("stopped_at").alias("_day")
    ).where("_day is not null")  # always so; the join asks for it, and with it on both sides the log is shuffled once
    in_day = Window.partitionBy(*keys).orderBy("stopped_at")
    stops = stops.withColumn("_before", F.max("restarted_at").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("_before").isNull() | (F.col("stopped_at") > F.col("_before"))
    # The latest start of a standstill as far as the stops of the day tell.
    stops = stops.withColumn("_start", F.max(F.when(opens, F.col("stopped_at"))).over(in_day))

    earlier = Window.partitionBy("machine_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    after_the_night = lambda start: F.col("_ended").isNull() | (F.col(start) > F.col("_ended"))
    days = stops.groupBy(*keys).agg(F.max("restarted_at").alias("_ended"), F.max("_start").alias("_last"))
    days = days.withColumn("_ended", F.max("_ended").over(earlier))
    days = days.select(*keys, "_ended", F.max(F.when(after_the_night("_last"), F.col("_last"))).over(earlier).alias("_still_open"))

    opened = opens & after_the_night("stopped_at")
    start = F.when(after_the_night("_start"), F.col("_start")).otherwise(F.col("_still_open"))
    return (
        stops.join(days, keys)
        .select("machine_id", "stop_id", "restarted_at", start.alias("stopped_at"), F.when(opened, F.greatest("_ended", "_before")).alias("_previous"))
        .groupBy("machine_id", "stopped_at")
        .agg(
            F.max("restarted_at").alias("restarted_at"),
            F.count_distinct("stop_id").alias("stops"),
            F.max("_previous").alias("previous_restart"),
        )
    )


def stop_timeline(log: DataFrame) -> DataFrame:
    """Standstills per machine with their length in minutes."""
    micros = cal.micros_between(F.col("stopped_at"), F.col("restarted_at"))
    return merge_stops(log).select(
        "machine_id", "stopped_at", "restarted_at", "stops", (micros / MICROS_PER_MINUTE).alias("minutes")
    )


def standstill_by_shift(timeline: DataFrame, shifts: DataFrame) -> DataFrame:
    """Machines that stood and their minutes in each shift of each day.

    Shifts begin and end on the hour, so a standstill is divided at the full hours and
    every part goes to the shifts that run in that hour; after midnight these are
    shifts of the day before. Where shifts overlap, each counts the time.
    """
    hour = lambda at: F.datediff(at, F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    begin, end = (cal.micros_between(zero, F.col(c)) for c in ("stopped_at", "restarted_at"))
    parts = timeline.select(
        "machine_id", begin.alias("_begin"), end.alias("_end"),
        F.explode(F.sequence(hour(F.col("stopped_at")), hour(F.col("restarted_at")))).alias("_hour"),
    )
    opening = F.col("_hour").cast("long") * MICROS_PER_HOUR
    micros = F.least("_end", opening + MICROS_PER_HOUR) - F.greatest("_begin", opening)
    parts = parts.select(
        "machine_id", micros.alias("_micros"), F.pmod("_hour", F.lit(24)).alias("_clock"),
        F.floor(F.col("_hour") / 24).cast("int").alias("_date"),
    ).where("_micros > 0")
    closing = F.col("end_hour") + F.when(F.col("end_hour") > F.col("start_hour"), 0).otherwise(24)
    hours = shifts.select("shift_id", "start_hour", "end_hour").distinct().select("shift_id", F.explode(F.sequence("start_hour", closing - 1)).alias("_at")).select(
        "shift_id", F.pmod("_at", F.lit(24)).cast("int").alias("_clock"), F.floor(F.col("_at") / 24).cast("int").alias("_nights")
    )
    shift_date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("_date") - F.col("_nights"))
    by_machine = parts.join(hours, "_clock").groupBy(
        shift_date.alias("shift_date"), "shift_id", "machine_id"
    ).agg(F.sum("_micros").alias("_micros"))
    return by_machine.groupBy("shift_date", "shift_id").agg(
        F.count("machine_id").alias("machines"), (F.sum("_micros") / MICROS_PER_MINUTE).alias("minutes")
    )


def failure_standstills(log: DataFrame, reasons: DataFrame) -> DataFrame:
    """Standstills of unplanned stops only, see ``merge_stops``."""
    return merge_stops(failure_flags(log, reasons).where("_failure"))


def failure_gaps_by_machine(log: DataFrame, reasons: DataFrame) -> DataFrame:
    """Clock time between failures and to repair per machine, in minutes.

    Only unplanned stops are merged; a gap runs from the end of one such standstill
    to the start of the machine's next and includes hours without production.
    """
    failures = failure_standstills(log, reasons)
    gap = cal.micros_between(F.col("previous_restart"), F.col("stopped_at")) / MICROS_PER_MINUTE
    repair = cal.micros_between(F.col("stopped_at"), F.col("restarted_at")) / MICROS_PER_MINUTE
    return failures.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.avg(gap).alias("mean_gap_min"),
        F.min(gap).alias("shortest_gap_min"),
        F.avg(repair).alias("mean_repair_min"),
    )
