"""The BI model and the dashboard's wide tables, filters and cross-filters.

The model keeps one join path between any two tables: the two facts link
only through ``run_id``, so a run measure is never repeated per event.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.functions import ratios as R
from shopfloor.operators import marts as M
from shopfloor.schemas import MARTS, columns

WIDE_EXTRA = (
    "machine_name", "production_line", "product_name", "product_category", "operator_name",
    "shift_name", "year_month", "month_name", "day_of_week", "is_weekend",
)


def _lookup(df: DataFrame, dim: DataFrame, key: str, cols) -> DataFrame:
    """Left join ``cols`` of ``dim`` on an exact ``key`` match; repeats multiply rows."""
    d = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{key}"), *cols)
    return df.join(d, df[key] == d[f"_{key}"], "left").drop(f"_{key}")


def widen(
    scores: DataFrame, products: DataFrame, operators: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Add product, operator, shift and calendar attributes to run-fact rows.

    Calendar attributes are computed from the run's own date: the calendar
    dimension covers every run date exactly once, so this equals the join.
    """
    out = _lookup(scores, products, "product_id", ["product_name", "product_category"])
    out = _lookup(out, operators, "operator_id", ["operator_name"])
    out = _lookup(out, shifts, "shift_id", ["shift_name"])
    d = F.col("production_date")
    return out.withColumns(
        {
            "year_month": cal.year_month(d),
            "month_name": cal.month_name(d),
            "day_of_week": cal.day_of_week(d),
            "is_weekend": cal.is_weekend(d),
        }
    )


def production_wide(
    runs: DataFrame, machines: DataFrame, events: DataFrame, reasons: DataFrame,
    products: DataFrame, operators: DataFrame, shifts: DataFrame,
) -> DataFrame:
    """Run fact widened with machine, product, operator, shift and calendar attributes.

    Machine name and line come from the same machines row as the cycle time.
    """
    scores = M.run_scores(runs, machines, extra=("machine_name", "production_line"))
    facts = M.add_downtime(scores, events, reasons)
    return widen(facts, products, operators, shifts).select(
        *columns(MARTS["fct_production"]), *WIDE_EXTRA
    )


def scores_wide(
    runs: DataFrame, machines: DataFrame, products: DataFrame, operators: DataFrame,
    shifts: DataFrame,
) -> DataFrame:
    """``production_wide`` without the downtime totals, for roll-ups of the ratios.

    Same rows: the downtime totals are one row per run and never multiply.
    """
    scores = M.run_scores(runs, machines, extra=("machine_name", "production_line"))
    return widen(scores, products, operators, shifts)


def downtime_wide(events: DataFrame, reasons: DataFrame, runs: DataFrame) -> DataFrame:
    """Events with their reason and their run's attributes, taken through ``run_id``.

    Machine and date come from the run, not the event; no run measure is
    carried, so nothing can be counted twice per event.
    """
    ev = M.fct_downtime(events).select("event_id", "run_id", "reason_id", "duration_min")
    ev = _lookup(ev, reasons, "reason_id", ["reason_description", "reason_category"])
    run_attrs = runs.where(F.col("run_id").isNotNull()).select(
        F.col("run_id").alias("_run_id"), "machine_id", "production_date", "shift_id",
        "product_id", "operator_id",
    )
    out = ev.join(run_attrs, ev["run_id"] == run_attrs["_run_id"], "left").drop("_run_id")
    return out.select(
        "event_id", "run_id", "reason_id", "duration_min", "reason_description",
        "reason_category", "machine_id", "production_date", "shift_id", "product_id",
        "operator_id",
    )


def _as_date(v):
    if v is None or isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def select_runs(
    facts: DataFrame, machines=None, shifts=None, products=None, period=None
) -> DataFrame:
    """Dashboard filters: OR within a field, AND across fields, inclusive period.

    ``None`` means no filter; a NULL value never passes a given filter.
    """
    cond = F.lit(True)
    for col, values in (("machine_id", machines), ("shift_id", shifts), ("product_id", products)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    if period is not None:
        lo, hi = (_as_date(v) for v in period)
        d = F.col("production_date")
        if lo is not None:
            cond = cond & (d >= F.lit(lo))
        if hi is not None:
            cond = cond & (d <= F.lit(hi))
    return facts.where(cond)


def cross_filter_events(selected_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Events of the selected runs, each event row once (a semi join)."""
    ids = selected_runs.select("run_id").where(F.col("run_id").isNotNull())
    return M.fct_downtime(events).join(ids, "run_id", "left_semi").select(
        *columns(MARTS["fct_downtime"])
    )


def cross_filter_runs(facts: DataFrame, events: DataFrame, reasons) -> DataFrame:
    """Runs with at least one stop for one of ``reasons``, each run row once."""
    hit = events.where(F.col("reason_id").isin(list(reasons))).select("run_id")
    return facts.join(hit, "run_id", "left_semi")


def selection_kpis(selected_runs: DataFrame, selected_events: DataFrame) -> DataFrame:
    """Headline figures of a selection: run measures at run grain, stops at event grain.

    Both facts are stacked and aggregated once, so neither multiplies the other.
    """
    runs = selected_runs.select(
        F.lit(True).alias("_is_run"), *R.RATIOS, F.lit(None).cast("long").alias("duration_min")
    )
    evs = selected_events.select(
        F.lit(False).alias("_is_run"),
        *[F.lit(None).cast("double").alias(c) for c in R.RATIOS],
        "duration_min",
    )
    both = runs.unionByName(evs)
    return both.agg(
        F.count_if(F.col("_is_run")).alias("runs"),
        *R.mean_ratios(),
        F.count_if(~F.col("_is_run")).alias("events"),
        F.coalesce(F.sum("duration_min"), F.lit(0)).cast("long").alias("downtime_minutes"),
    )


def bi_model(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Shape the marts into the BI model with one join path between tables.

    Operators lose both shift columns (the run carries its shift), the calendar
    key becomes ``production_date``, the run fact loses the cycle time (the
    machine carries it) and the event fact loses machine and date (it reaches
    them through its run).
    """
    return {
        "dim_machines": marts["dim_machines"],
        "dim_products": marts["dim_products"],
        "dim_operators": marts["dim_operators"].drop("shift_id", "shift_name"),
        "dim_shifts": marts["dim_shifts"],
        "dim_dates": marts["dim_dates"].withColumnRenamed("date_day", "production_date"),
        "dim_downtime_reasons": marts["dim_downtime_reasons"],
        "fct_production": marts["fct_production"].drop("ideal_cycle_time_sec"),
        "fct_downtime": marts["fct_downtime"].drop("machine_id", "production_date"),
    }


def wide_partials(
    scores: DataFrame, products: DataFrame, operators: DataFrame, shifts: DataFrame, by,
) -> DataFrame:
    """Additive mean partials of ``production_wide`` rows, grouped finer than ``by``.

    The run-fact rows are first aggregated per (``by`` run columns, product,
    operator, shift); the product, operator and shift tables then meet that
    aggregate, not the fact. A partial row matching k rows of a dimension is
    repeated k times, exactly as the wide table repeats its runs, so summing
    the result per ``by`` gives the roll-up of ``production_wide``.
    ``product_category`` may be in ``by``; it comes from each matching product.
    """
    by = list(by)
    fine = [c for c in by if c != "product_category"]
    fine += [c for c in ("product_id", "operator_id", "shift_id") if c not in fine]
    parts = scores.groupBy(*fine).agg(F.count(F.lit(1)).alias("runs"), *R.mean_partials())
    extra = ["product_category"] if "product_category" in by else []
    out = _lookup(parts, products, "product_id", extra)
    out = _lookup(out, operators, "operator_id", [])
    out = _lookup(out, shifts, "shift_id", [])
    return out.select(*by, "runs", *[f"_{k}_{c}" for c in R.RATIOS for k in ("s", "n")])


def oee_by_wide(
    scores: DataFrame, products: DataFrame, operators: DataFrame, shifts: DataFrame, by,
) -> DataFrame:
    """Runs and mean ratios of ``production_wide`` rows per group ``by``."""
    parts = wide_partials(scores, products, operators, shifts, by)
    return parts.groupBy(*by).agg(F.sum("runs").alias("runs"), *R.merge_partials()).select(
        *by, F.col("runs").cast("long").alias("runs"), *R.finish_means()
    )
