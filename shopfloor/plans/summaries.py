"""Written summaries that answer dashboard questions without reading the facts again."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.sources import fs
from shopfloor.sources.tables import read_table, table_path, write_table
from shopfloor.sources.workspace import shared_root
from shopfloor.streaming.jobs import latest_state

LAYER = "summaries"
DAYS, RUNS, VALUES = "oee_by_day", "selection_runs", "selection_values"
DAY_SUMMARY = "production_date date, runs long, oee array<struct<value: double, runs: long>>"
#: Days of one file of summaries.
DAYS_PER_FILE = 500
#: Filters of the dashboard and the column behind each.
FIELDS = {"machine": "machine_id", "shift": "shift_id", "product": "product_id"}


# --- OEE quantiles of any period ------------------------------------------------

def summarize_days(facts: DataFrame) -> DataFrame:
    """One row per day: its scored runs and how many have each OEE.

    OEE has four decimals, so a day has some ten thousand different values at most, however many
    runs it has, and quantiles of any days together are exact.
    """
    counts = facts.where("production_date is not null").groupBy("production_date", "oee").count()
    # Filtering by OEE would compute its long formula again for the filter.
    known = F.when(F.col("oee").isNotNull(), F.struct(F.col("oee").alias("value"), F.col("count").alias("runs")))
    days = counts.groupBy("production_date").agg(F.sum(known["runs"]).alias("runs"), F.sort_array(F.collect_list(known)).alias("oee"))
    return days.where("runs is not null").select("runs", "oee", "production_date")


def refresh_days(facts: DataFrame, warehouse: str) -> int:
    """Write the summaries of the days that differ from the written ones; returns how many.

    Each refresh appends a batch with these days only, and readers take the newest summary of a
    day. A day that lost all of its runs gets an empty one.
    """
    spark = facts.sparkSession
    shared_root(spark)
    old, path = read_days(spark, warehouse), table_path(warehouse, LAYER, DAYS)
    fresh = summarize_days(facts).select("production_date", F.col("runs").alias("_runs"), F.col("oee").alias("_oee"))
    both = fresh.join(old, "production_date", "full").where(~F.col("oee").eqNullSafe(F.col("_oee")))
    nothing = F.from_json(F.lit("[]"), old.schema["oee"].dataType)
    changed = both.select("production_date", F.coalesce("_runs", F.lit(0)).alias("runs"), F.coalesce("_oee", nothing).alias("oee"))
    changed = changed.checkpoint()
    n = changed.count()
    if n:
        staged = f"{warehouse.rstrip('/')}/_staging/{LAYER}/{DAYS}-{uuid.uuid4().hex[:12]}"
        changed.coalesce(max(1, n // DAYS_PER_FILE)).write.parquet(staged)
        latest = _batches(spark, path).agg(F.max("batch_id")).first()[0] or 0
        fs.rename(spark, staged, f"{path}/batch_id={latest + 1}")
    return n


def _batches(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{DAY_SUMMARY}, batch_id long"
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def read_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """The present summary of each day."""
    return latest_state(_batches(spark, table_path(warehouse, LAYER, DAYS)), ["production_date"])


def quantiles_by_period(days: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Runs, lowest tenth and median of OEE per ``period``, from the summaries of its days.

    ``periods`` maps ``production_date`` to ``period``, several if they overlap; by default these are
    each month, each quarter and all days.
    """
    day = F.col("production_date")
    if periods is None:
        quarter = F.concat(F.year(day), F.lit("-Q"), F.quarter(day))
        periods = days.select(day, F.explode(F.array(cal.year_month(day), quarter, F.lit("all"))).alias("period"))
    values = days.join(periods, "production_date").select("period", F.inline("oee")).groupBy("period", "value").agg(F.sum("runs").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("period").orderBy("value"))
    total = F.sum("n").over(Window.partitionBy("period"))
    ranked = values.select("period", "value", "n", upto.alias("_upto"), total.alias("_total"))
    at = lambda percent: F.min(F.when(F.col("_upto") >= F.ceil(F.col("_total") * percent / 100), F.col("value")))
    return ranked.groupBy("period").agg(F.sum("n").alias("runs"), at(10).alias("p10"), at(50).alias("p50"))


# --- states of the dashboard's filters --------------------------------------------

def index_selection(runs: DataFrame, events: DataFrame, warehouse: str) -> None:
    """Write what any selection needs: each run with all that a filter can ask for, and every value of each filter.

    Reasons are collected per run, each once, so a run with many stops stays one row.
    """
    reasons = events.where("run_id is not null and reason_id is not null").groupBy("run_id").agg(F.collect_set("reason_id").alias("reason"))
    own = [F.col(c).alias(field) for field, c in FIELDS.items()]
    month = cal.year_month(F.col("production_date")).alias("year_month")
    rows = runs.select("run_id", "production_date", month, *own).join(reasons, "run_id", "left").drop("run_id")
    write_table(rows, warehouse, LAYER, RUNS, partition_by=["year_month"])
    values = [runs.select(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in FIELDS.items()]
    values.append(events.select(F.lit("reason").alias("field"), F.col("reason_id").alias("value")))
    write_table(reduce(DataFrame.unionByName, values).where("value is not null").distinct(), warehouse, LAYER, VALUES)


def selection_states(spark: SparkSession, warehouse: str, selection: dict[str, list[str] | None], period=None) -> DataFrame:
    """For every filter value: how many runs it has under the filters of all other fields, and its state.

    ``selection`` maps ``machine``, ``shift``, ``product`` and ``reason`` to the chosen values; a missing list
    filters nothing. ``period`` is a pair of days. A run that fails no filter counts for all of its
    values, one that fails a single filter for its values in that field only. So one pass over the
    index answers for all fields together.
    """
    rows = read_table(spark, warehouse, LAYER, RUNS)
    if period is not None:
        first, last = (F.lit(d).cast("date") for d in period)
        months = F.col("year_month").between(cal.year_month(first), cal.year_month(last))
        rows = rows.where(months & F.col("production_date").between(first, last))
    chosen = {f: v for f, v in selection.items() if v is not None}
    fails = {f: ~F.coalesce(F.arrays_overlap("reason", F.lit(v)) if f == "reason" else F.col(f).isin(v), F.lit(False)) for f, v in chosen.items()}
    failed = F.array_compact(F.array(*(F.when(no, f) for f, no in fails.items()), F.lit(None).cast("string")))
    every = [F.struct(F.lit(f).alias("field"), F.array(f).alias("values")) for f in FIELDS] + [F.struct(F.lit("reason").alias("field"), F.col("reason").alias("values"))]
    counting = F.filter(F.array(*every), lambda x: (F.size("_failed") == 0) | (x["field"] == F.element_at("_failed", 1)))
    counts = (
        rows.withColumn("_failed", failed).where(F.size("_failed") <= 1)
        .select(F.inline(counting)).select("field", F.explode("values").alias("value"))
        .groupBy("field", "value").agg(F.count("*").alias("runs"))
    )
    listed = F.lit(False)
    for field, values in chosen.items():
        listed = listed | ((F.col("field") == field) & F.col("value").isin(values))
    runs = F.coalesce("runs", F.lit(0))
    state = F.when(listed, "selected").when(runs == 0, "excluded").when(F.col("field").isin(list(chosen)), "alternative").otherwise("possible")
    return read_table(spark, warehouse, LAYER, VALUES).join(counts, ["field", "value"], "left").select("field", "value", runs.alias("runs"), state.alias("state"))
