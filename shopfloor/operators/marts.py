"""The star schema: six dimensions and two facts built from staging frames.

Nothing is deduplicated: a repeated key in a dimension repeats the fact rows
that match it, exactly as a left join does. The checks in
:mod:`shopfloor.operators.checks` report such repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.functions import ratios as R
from shopfloor.operators.staging import stage_all
from shopfloor.schemas import MARTS, PLANNED, UNPLANNED, columns


def dim_machines(machines: DataFrame) -> DataFrame:
    return machines.select(*columns(MARTS["dim_machines"]))


def dim_products(products: DataFrame) -> DataFrame:
    return products.select(*columns(MARTS["dim_products"]))


def dim_shifts(shifts: DataFrame) -> DataFrame:
    return shifts.select(*columns(MARTS["dim_shifts"]))


def dim_downtime_reasons(reasons: DataFrame) -> DataFrame:
    return reasons.select(*columns(MARTS["dim_downtime_reasons"]))


def dim_operators(operators: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each operator with the name of their home shift (NULL when it matches none)."""
    names = (
        shifts.where(F.col("shift_id").isNotNull()).select("shift_id", "shift_name")
    )
    o = operators.alias("o")
    return o.join(names.alias("s"), F.col("o.shift_id") == F.col("s.shift_id"), "left").select(
        "o.operator_id", "o.operator_name", "o.shift_id", "s.shift_name"
    )


def date_bounds(runs: DataFrame) -> DataFrame:
    """One row: first and last non-NULL run date (NULL, NULL without dates)."""
    return runs.agg(
        F.min("production_date").alias("lo"), F.max("production_date").alias("hi")
    )


def calendar_columns(d) -> list:
    """Calendar attributes of a date column, as in ``dim_dates``."""
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        cal.year_month(d).alias("year_month"),
        cal.month_name(d).alias("month_name"),
        cal.day_of_week(d).alias("day_of_week"),
        cal.is_weekend(d).alias("is_weekend"),
    ]


def dim_dates(runs: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last run date, both included.

    The span comes from a global min/max (one row), so the calendar is bounded
    by the date range, not by the number of runs.
    """
    days = date_bounds(runs).select(cal.date_spine(F.col("lo"), F.col("hi")).alias("date_day"))
    return days.select("date_day", *calendar_columns(F.col("date_day")))


def reason_weights(
    reasons: DataFrame, planned: str = PLANNED, unplanned: str = UNPLANNED
) -> DataFrame:
    """Per reason id: how many catalogue rows it has, and how many are planned or unplanned.

    Joining an event to these counts gives the same sums as joining it to every
    catalogue row with its reason id, without multiplying event rows.
    """
    cat = F.col("reason_category")
    return (
        reasons.where(F.col("reason_id").isNotNull())
        .groupBy("reason_id")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.count_if(cat == planned).alias("_kp"),
            F.count_if(cat == unplanned).alias("_ku"),
        )
    )


def weigh_events(
    events: DataFrame, reasons: DataFrame, planned: str = PLANNED, unplanned: str = UNPLANNED
) -> DataFrame:
    """Events with the minutes they add to the total, planned and unplanned sums.

    An event whose reason id has k catalogue rows counts k times (once when it
    has none); ``_mins_planned`` follows ``sum(CASE WHEN category = planned THEN
    minutes ELSE 0 END)`` over those rows, so a NULL duration stays NULL only
    when every matching row is planned. Also adds ``_other``: rows neither
    planned nor unplanned, including events without a catalogue row.
    """
    w = reason_weights(reasons, planned, unplanned)
    k = F.coalesce(F.col("_k"), F.lit(1))
    kp = F.coalesce(F.col("_kp"), F.lit(0))
    ku = F.coalesce(F.col("_ku"), F.lit(0))
    dur = F.col("duration_min")

    def share(n):
        return F.when(n == k, dur * n).otherwise(F.coalesce(dur, F.lit(0)) * n)

    return events.join(w, "reason_id", "left").select(
        *events.columns,
        (dur * k).alias("_mins_total"),
        share(kp).alias("_mins_planned"),
        share(ku).alias("_mins_unplanned"),
        (k - kp - ku).alias("_k_other"),
    )


def downtime_by_run(events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Total, planned and unplanned downtime minutes per run id (NULL run id is one group)."""
    return (
        weigh_events(events.select("run_id", "reason_id", "duration_min"), reasons)
        .groupBy("run_id")
        .agg(
            F.sum("_mins_total").alias("downtime_min"),
            F.sum("_mins_planned").alias("planned_downtime_min"),
            F.sum("_mins_unplanned").alias("unplanned_downtime_min"),
        )
    )


def with_cycle_time(runs: DataFrame, machines: DataFrame, extra=(), valid: Column | None = None) -> DataFrame:
    """Runs with the ideal cycle time of each machines row that has their machine id.

    A run whose machine id matches no row keeps one row with NULL cycle time; a
    machine id listed twice gives two rows. This is the grain of the run fact.
    ``extra`` names further machine columns taken from the same matching row, and ``valid``
    is a condition on these and the run that a matching row must meet.

    The join's key is the machine id, or for a missing id a value that no machine has
    and that differs from run to run. So runs without a machine spread over all tasks,
    and a later grouping by machine id sums up within the tasks before it shuffles.
    """
    m = machines.where(F.col("machine_id").isNotNull()).select(
        F.col("machine_id").alias("_m_id"), "ideal_cycle_time_sec", *extra
    )
    nowhere = F.concat(F.lit("\0"), F.xxhash64("run_id").cast("string"))
    keyed = runs.withColumn("_m_key", F.coalesce("machine_id", nowhere))
    same = F.col("_m_key") == F.col("_m_id")
    return keyed.join(m, same if valid is None else same & valid, "left").drop("_m_key", "_m_id")


def one_cycle_time(machines: DataFrame) -> DataFrame:
    """One row per machine id: re-registered machines have their shortest positive cycle time."""
    c = F.col("ideal_cycle_time_sec")
    return machines.groupBy("machine_id").agg(F.min(F.when(c > 0, c)).alias("ideal_cycle_time_sec"))


def with_ratios(df: DataFrame) -> DataFrame:
    a = R.availability(F.col("run_time_min"), F.col("planned_time_min"))
    p = R.performance(F.col("total_count"), F.col("run_time_min"), F.col("ideal_cycle_time_sec"))
    q = R.quality(F.col("good_count"), F.col("total_count"))
    scored = df.select("*", a.alias("availability"), p.alias("performance"), q.alias("quality"))
    return scored.select(
        "*", R.oee(F.col("availability"), F.col("performance"), F.col("quality")).alias("oee")
    )


def run_scores(runs: DataFrame, machines: DataFrame, extra=()) -> DataFrame:
    """Run fact without the downtime totals: same rows, cycle time and the four ratios.

    None of the ratios depends on downtime, so checks and roll-ups of the
    ratios use this and skip the event aggregation.
    """
    return with_ratios(with_cycle_time(runs, machines, extra))


def add_downtime(scores: DataFrame, events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Join the per-run downtime totals (0 when a run has no events)."""
    downtime = downtime_by_run(events, reasons).where(F.col("run_id").isNotNull())
    dt = ("downtime_min", "planned_downtime_min", "unplanned_downtime_min")
    facts = scores.join(downtime, "run_id", "left")
    return facts.select(
        *[R.zero_if_null(F.col(c)).cast("long").alias(c) if c in dt else F.col(c)
          for c in facts.columns]
    )


def fct_production(
    runs: DataFrame, machines: DataFrame, events: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Run fact: each run with downtime totals, cycle time, A, P, Q and OEE.

    Events are aggregated to one row per run before the join, so the join
    keeps the run grain and a run with many stops costs one row.
    """
    facts = add_downtime(run_scores(runs, machines), events, reasons)
    return facts.select(*columns(MARTS["fct_production"]))


def fct_downtime(events: DataFrame) -> DataFrame:
    """Event fact: every event row, orphans included, reason ahead of date."""
    return events.select(*columns(MARTS["fct_downtime"]))


def build_marts(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Seven raw tables in, the eight marts out (lazy frames)."""
    s = stage_all(raw)
    return {
        "fct_production": fct_production(
            s["production_runs"], s["machines"], s["downtime_events"], s["downtime_reasons"]
        ),
        "fct_downtime": fct_downtime(s["downtime_events"]),
        "dim_machines": dim_machines(s["machines"]),
        "dim_products": dim_products(s["products"]),
        "dim_operators": dim_operators(s["operators"], s["shifts"]),
        "dim_shifts": dim_shifts(s["shifts"]),
        "dim_dates": dim_dates(s["production_runs"]),
        "dim_downtime_reasons": dim_downtime_reasons(s["downtime_reasons"]),
    }
