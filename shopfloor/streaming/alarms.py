"""Alarms for machines that stand too long, from the controllers' stop and restart signals.

The state remembers since when each machine stands and how many of its stops are open. A
timer on the signals' own clock raises the alarm, so it doesn't wait for the restart.
Running machines are dropped from the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopfloor.functions import calendar as cal
from shopfloor.streaming.jobs import run_to_end

#: ``at`` is plant time; ``change`` is 1 when a stop begins and -1 when it ends.
SIGNALS = "machine_id string, at timestamp_ntz, change int"
#: Signals may come this much out of order.
DISORDER_MINUTES = 10
MINUTE = 60_000_000
#: Machines are followed in so many groups. Each call costs far more than a signal, so a machine has none of its own.
GROUPS = 512
STATE = "machines array<string>, since array<long>, ended array<long>, stops array<int>, raised array<boolean>"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def stop_signals(log: DataFrame) -> DataFrame:
    """The stop and restart signals behind the usable rows of the stop log."""
    used = log.where("machine_id is not null and restarted_at > stopped_at")
    ends = F.array(F.struct(F.col("stopped_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("restarted_at").alias("at"), F.lit(-1).alias("change")))
    return used.select("machine_id", F.explode(ends).alias("s")).select("machine_id", "s.*")


def _watch(limit: int):
    """Follows the machines of one group; times are microseconds. Gives the start of each standstill that reaches ``limit``."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        machines = {m: rest for m, *rest in zip(*state.get)} if state.exists else {}
        now, alarms = state.getCurrentWatermarkMs() * 1000, []
        if not state.hasTimedOut:
            signals = pd.concat(batches).sort_values(["micros", "change"], ascending=[True, False])
            for machine, at, change in zip(*(signals[c].tolist() for c in ("machine_id", "micros", "change"))):
                since, ended, stops, raised = machines.get(machine, (-1, -1, 0, False))
                if stops and not raised and at >= since + limit:
                    alarms.append((machine, since))
                    raised = True
                if change > 0 and not stops and at != ended:  # a stop that begins at the restart goes on with it
                    since, raised = at, False
                stops += change
                machines[machine] = since, ended if stops else at, stops, raised
        kept, due = [], []
        for machine, (since, ended, stops, raised) in machines.items():
            if stops and not raised and since + limit <= now:
                alarms.append((machine, since))
                raised = True
            if stops or ended + DISORDER_MINUTES * MINUTE > now:
                kept.append((machine, since, ended, stops, raised))
                if not (stops and raised):
                    due.append(since + limit if stops else ended + DISORDER_MINUTES * MINUTE)
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            if due:
                state.setTimeoutTimestamp(max(min(due), now + 1000) // 1000)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"machine_id": [m for m, _ in alarms], "micros": pd.Series([since for _, since in alarms], dtype="int64")})

    return run


def standstill_alarms(
    spark: SparkSession, signals: str, out: str, checkpoint: str, minutes: int = 120,
    max_files: int | None = None, max_batches: int | None = None,
):
    """Append one alarm to ``out`` for every standstill that reaches ``minutes``.

    ``signals`` is a folder of appended Parquet files, see ``SIGNALS``, in order of time. A
    machine stands while any of its stops is open; stops that touch belong together.
    """
    reader = spark.readStream.schema(SIGNALS)
    stream = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(signals)
    micros = cal.micros_between(_epoch(), F.col("at"))
    timed = stream.select("machine_id", micros.alias("micros"), "change").withColumn("clock", F.timestamp_micros("micros"))
    timed = timed.withColumn("group", F.pmod(F.xxhash64("machine_id"), F.lit(GROUPS)))
    alarms = timed.withWatermark("clock", f"{DISORDER_MINUTES} minutes").groupBy("group").applyInPandasWithState(
        _watch(minutes * MINUTE), "machine_id string, micros long", STATE, "append", GroupStateTimeout.EventTimeTimeout,
    )
    at = lambda extra: _epoch() + F.make_dt_interval(secs=((F.col("micros") + extra) / 1_000_000).cast("decimal(18,6)"))
    rows = alarms.select("machine_id", at(0).alias("stopped_at"), at(minutes * MINUTE).alias("alarm_at"))
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return run_to_end(writer, max_batches)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """The alarms raised so far."""
    return spark.read.schema("machine_id string, stopped_at timestamp_ntz, alarm_at timestamp_ntz").parquet(out)
