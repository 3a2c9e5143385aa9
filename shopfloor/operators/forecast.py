"""Forecast of unplanned stop minutes per machine and week.

The model is a credibility estimate. A machine's forecast lies between its own weekly mean
and the mean of all machines, the nearer to its own the more weeks it has and the
more machines differ from one another compared with the weeks of one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.operators.downtime import failure_flags

TEST_WEEKS = 8


def machine_weeks(runs: DataFrame, events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Unplanned stop minutes of every machine in every week in which it had a run."""
    week = cal.week_start(F.col("production_date")).alias("week_start")
    weeks = runs.where("machine_id is not null and production_date is not null").select("machine_id", week).distinct()
    minutes = (
        failure_flags(events.where("machine_id is not null"), reasons).where("_failure")
        .groupBy("machine_id", week).agg(F.sum("duration_min").alias("_minutes"))
    )
    return weeks.join(minutes, ["machine_id", "week_start"], "left").select(
        "machine_id", "week_start", F.coalesce("_minutes", F.lit(0)).cast("long").alias("actual_minutes")
    )


def first_test_week(runs: DataFrame, weeks: int = TEST_WEEKS) -> DataFrame:
    """One row: the Monday on which the latest ``weeks`` weeks of the runs begin."""
    latest = cal.week_start(F.max("production_date"))
    return runs.agg(F.date_sub(latest, 7 * (weeks - 1)).alias("first_week"))


def train(history: DataFrame) -> DataFrame:
    """The model: weekly minutes to expect of each machine.

    The row without a machine holds the mean of all, for machines without history.
    Without any history the model has that row alone, with 0 minutes.
    """
    minutes = F.col("actual_minutes").cast("double")
    own = history.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum(minutes).alias("_sum"), F.sum(minutes * minutes).alias("_squares")
    )
    between = F.sum(F.col("_sum") * F.col("_sum") / F.col("weeks"))
    n, machines, total = F.sum("weeks"), F.count(F.lit(1)), F.sum("_sum")
    within = F.try_divide(F.sum("_squares") - between, n - machines)
    spread = F.try_divide(
        between - total * total / n - (machines - 1) * within, n - F.sum(F.col("weeks") * F.col("weeks")) / n
    )
    everyone = own.agg(
        F.coalesce(n, F.lit(0)).alias("_all_weeks"),
        F.coalesce(F.try_divide(total, n), F.lit(0.0)).alias("_mean"),
        F.coalesce(within, F.lit(0.0)).alias("_within"),
        F.greatest(spread, F.lit(0.0)).alias("_spread"),
    )
    trust = F.coalesce(
        F.try_divide(F.col("weeks") * F.col("_spread"), F.col("weeks") * F.col("_spread") + F.col("_within")), F.lit(0.0)
    )
    expected = trust * F.col("_sum") / F.col("weeks") + (1 - trust) * F.col("_mean")
    each = own.join(F.broadcast(everyone), how="cross").select("machine_id", "weeks", expected.alias("expected_minutes"))
    rest = everyone.select(
        F.lit(None).cast("string").alias("machine_id"), F.col("_all_weeks").alias("weeks"), F.col("_mean").alias("expected_minutes")
    )
    return each.unionByName(rest)


def predict(model: DataFrame, weeks: DataFrame) -> DataFrame:
    """``weeks`` (a row per machine and week) with ``predicted_minutes``, never NULL."""
    known = model.where("machine_id is not null").select("machine_id", "expected_minutes")
    others = model.where("machine_id is null").select("expected_minutes").scalar()
    return weeks.join(known, "machine_id", "left").select(
        *weeks.columns, F.coalesce("expected_minutes", others).alias("predicted_minutes")
    )
