"""How long machines run before they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.operators.standstills import MICROS_PER_MINUTE, failure_standstills


def running_times(log: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per machine, how often it ran how long (``micros``) until a failure, or was still running (``open``).

    Times run from the end of one unplanned standstill to the start of the next. The last one
    of a machine is open: it lasts until the latest stop in the whole log.
    """
    failures = failure_standstills(log, reasons)
    gaps = failures.where("previous_restart is not null").select(
        "machine_id", cal.micros_between(F.col("previous_restart"), F.col("stopped_at")).alias("micros"), F.lit(0).alias("open")
    )
    end = log.agg(F.max("stopped_at").alias("end"))
    last = failures.groupBy("machine_id").agg(F.max("restarted_at").alias("restarted_at"))
    still = last.join(F.broadcast(end), F.col("restarted_at") < F.col("end")).select(
        "machine_id", cal.micros_between(F.col("restarted_at"), F.col("end")).alias("micros"), F.lit(1).alias("open")
    )
    return gaps.unionByName(still).groupBy("machine_id", "micros").agg(
        F.count_if(F.col("open") == 0).alias("failures"), F.sum("open").alias("open")
    )


def failure_survival(log: DataFrame, reasons: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per machine: the share of running times that outlast ``minutes``.

    One row per distinct time to failure, with the times ``at_risk``, of at least this length,
    and the ``failures`` at this length. Open times count as long as they are known to have
    lasted. The windows see each length once, so a machine that fails very often is no hot key.
    """
    by_machine = Window.partitionBy("machine_id")
    at_least = by_machine.orderBy(F.desc("micros")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = by_machine.orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)
    lengths = running_times(log, reasons).withColumn("at_risk", F.sum(F.col("failures") + F.col("open")).over(at_least))
    return lengths.where("failures > 0").select(
        "machine_id", "at_risk", (F.col("micros") / MICROS_PER_MINUTE).alias("minutes"), "failures",
        F.product(1 - F.col("failures") / F.col("at_risk")).over(up_to).alias("survival"),
    )
