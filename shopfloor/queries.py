"""Named analyses over a folder of raw MES tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the seven raw
tables as ``<name>.parquet``, and returns a lazy DataFrame. They stage the
raw tables and call the operators; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import calendar as cal
from shopfloor.operators import approx, bi, changeovers, checks, forecast, kpis, precursors, reconcile, repair, standstills, survival
from shopfloor.operators import marts as M
from shopfloor.operators.staging import STAGING
from shopfloor.plans import publish, summaries
from shopfloor.schemas import MARTS, RAW_TABLES
from shopfloor.sources.raw import read_raw
from shopfloor.sources import tables as TB
from shopfloor.sources.tables import publish_views, read_table, write_table
from shopfloor.sources.workspace import fresh_folder

# The dashboard selection used by the selection queries: four machines, the
# first and third shifts, every product, June to November 2025.
SELECTION = {
    "machines": ["M0000001", "M0000002", "M0000003", "M0000005"],
    "shifts": ["T1", "T3"],
    "products": None,
    "period": ("2025-06-01", "2025-11-30"),
}
# Stop reasons whose runs the reason cross-filter selects.
REASON_SELECTION = ["R202", "R207", "R217"]
# Id columns of the facts and the catalogue that each refers to.
ID_CATALOGUES = {
    ("production_runs", "machine_id"): "machines",
    ("production_runs", "product_id"): "products",
    ("production_runs", "operator_id"): "operators",
    ("production_runs", "shift_id"): "shifts",
    ("downtime_events", "machine_id"): "machines",
    ("downtime_events", "reason_id"): "downtime_reasons",
}
# How many machines the bottleneck report names.
BOTTLENECK_K = 2


class Tables:
    """Staged raw tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self._cache = spark, folder, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = STAGING[name](read_raw(self.spark, self.folder, name))
        return self._cache[name]

    @property
    def runs(self):
        return self["production_runs"]

    @property
    def events(self):
        return self["downtime_events"]

    @property
    def reasons(self):
        return self["downtime_reasons"]

    @property
    def machines(self):
        return self["machines"]

    def fct_production(self):
        return M.fct_production(self.runs, self.machines, self.events, self.reasons)

    def scores(self):
        """Run-fact rows with the ratios but without downtime totals."""
        return M.run_scores(self.runs, self.machines)

    def wide_scores(self):
        return bi.scores_wide(
            self.runs, self.machines, self["products"], self["operators"], self["shifts"]
        )

    def line_scores(self):
        return M.run_scores(self.runs, self.machines, extra=("production_line",))

    def wide_partials(self, by):
        return bi.wide_partials(
            self.line_scores(), self["products"], self["operators"], self["shifts"], by
        )

    def oee_by_wide(self, by):
        return bi.oee_by_wide(
            self.line_scores(), self["products"], self["operators"], self["shifts"], by
        )

    def marts(self):
        return M.build_marts({n: self[n] for n in STAGING})


# --- marts ------------------------------------------------------------------

def fct_production(spark, folder):
    """Run fact: every run row (once per matching machine row) with downtime totals, cycle time, A, P, Q and OEE."""
    return Tables(spark, folder).fct_production()


def downtime_by_run(spark, folder):
    """Total, planned and unplanned downtime minutes per run id."""
    t = Tables(spark, folder)
    return M.downtime_by_run(t.events, t.reasons)


def fct_downtime(spark, folder):
    """Event fact: every downtime event row, orphans and repeats included."""
    return M.fct_downtime(Tables(spark, folder).events)


def dim_dates(spark, folder):
    """Gap-free calendar from the first to the last run date."""
    return M.dim_dates(Tables(spark, folder).runs)


def date_bounds(spark, folder):
    """First and last run date (the calendar's bounds), one row."""
    return M.date_bounds(Tables(spark, folder).runs)


def dim_machines(spark, folder):
    """Machine dimension, rows passed through unchanged."""
    return M.dim_machines(Tables(spark, folder).machines)


def dim_products(spark, folder):
    """Product dimension, rows passed through unchanged."""
    return M.dim_products(Tables(spark, folder)["products"])


def dim_operators(spark, folder):
    """Operator dimension with the name of each operator's home shift."""
    t = Tables(spark, folder)
    return M.dim_operators(t["operators"], t["shifts"])


def dim_shifts(spark, folder):
    """Shift dimension, rows passed through unchanged."""
    return M.dim_shifts(Tables(spark, folder)["shifts"])


def dim_downtime_reasons(spark, folder):
    """Stop-reason dimension, rows passed through unchanged."""
    return M.dim_downtime_reasons(Tables(spark, folder).reasons)


# --- KPIs -----------------------------------------------------------------

def plant_kpis(spark, folder):
    """Headline figures: run count and the mean of each ratio over all runs."""
    return kpis.plant_kpis(Tables(spark, folder).scores())


def plant_kpis_weighted(spark, folder):
    """Plant figures weighted by time and ideal output; A * P * Q = OEE."""
    return kpis.plant_kpis_weighted(Tables(spark, folder).scores())


def oee_by_machine(spark, folder):
    """Mean ratios per machine with the gap to the 85% target."""
    return kpis.oee_by_machine(Tables(spark, folder).scores())


def oee_by_shift(spark, folder):
    """Mean ratios per shift of the run, with the shift's name."""
    t = Tables(spark, folder)
    return kpis.oee_by_shift(t.scores(), t["shifts"])


def oee_by_line(spark, folder):
    """Mean ratios per production line over the wide run table."""
    return Tables(spark, folder).oee_by_wide(["production_line"])


def oee_by_product(spark, folder):
    """Mean ratios per product and category over the wide run table."""
    return Tables(spark, folder).oee_by_wide(["product_id", "product_category"])


def oee_by_shift_line(spark, folder):
    """Mean OEE and components per production line and shift of the run."""
    return Tables(spark, folder).oee_by_wide(["production_line", "shift_id"])


def oee_subtotals(spark, folder):
    """Mean and weighted OEE by line, shift and month with every subtotal up to the plant."""
    facts = Tables(spark, folder).line_scores()
    month = cal.year_month(F.col("production_date"))
    return kpis.oee_subtotals(facts.withColumn("year_month", month), ["production_line", "shift_id", "year_month"])


def machine_availability_trend(spark, folder):
    """Weekly availability per machine and its change from the week before."""
    return kpis.availability_trend(Tables(spark, folder).runs)


def oee_by_operator(spark, folder):
    """Mean ratios per operator of the run."""
    return kpis.oee_by(Tables(spark, folder).scores(), ["operator_id"])


def oee_control_chart(spark, folder):
    """Daily OEE per machine with control limits, telling unusual days from ordinary variation."""
    return kpis.oee_control_chart(Tables(spark, folder).scores())


def oee_weekend_split(spark, folder):
    """Mean ratios on weekdays against weekends."""
    return kpis.oee_weekend_split(Tables(spark, folder).scores())


def oee_rollup_line_machine(spark, folder):
    """Mean ratios per machine within each line, line subtotals and a plant total."""
    t = Tables(spark, folder)
    fine = t.wide_partials(["production_line", "machine_id"])
    return kpis.oee_rollup(fine, "production_line", "machine_id")


def monthly_trend(spark, folder):
    """Pieces made (total and good) and mean OEE per month."""
    return kpis.monthly_trend(Tables(spark, folder).scores())


def oee_by_machine_month(spark, folder):
    """Mean ratios per machine and month."""
    return kpis.oee_by_machine_month(Tables(spark, folder).scores())


def daily_plant_oee(spark, folder):
    """Pieces and mean ratios for the whole plant group per day."""
    return kpis.daily_plant_oee(Tables(spark, folder).scores())


def oee_weighted_by_machine(spark, folder):
    """Time- and output-weighted ratios per machine."""
    return kpis.oee_weighted_by(Tables(spark, folder).scores(), ["machine_id"])


def oee_losses_by_machine(spark, folder):
    """Planned minutes per machine split into the three OEE losses and productive time."""
    t = Tables(spark, folder)
    return kpis.oee_losses_by(M.with_cycle_time(t.runs, M.one_cycle_time(t.machines)), ["machine_id"])


def oee_distribution_by_line(spark, folder):
    """Runs per ten-point OEE band within each production line (the dashboard histogram)."""
    return kpis.oee_distribution(Tables(spark, folder).line_scores(), ["production_line"])


def bottlenecks(spark, folder):
    """The machines with the lowest OEE and their gaps to the plant figures."""
    return kpis.bottlenecks(Tables(spark, folder).scores(), k=BOTTLENECK_K)


# --- BI model ---------------------------------------------------------------

def production_wide(spark, folder):
    """Run fact widened with machine, product, operator, shift and calendar attributes."""
    t = Tables(spark, folder)
    return bi.production_wide(
        t.runs, t.machines, t.events, t.reasons, t["products"], t["operators"], t["shifts"]
    )


def downtime_wide(spark, folder):
    """Events with their reason and their run's attributes, reached through run_id."""
    t = Tables(spark, folder)
    return bi.downtime_wide(t.events, t.reasons, t.runs)


def _selected(t: Tables):
    return bi.select_runs(t.scores(), **SELECTION)


def select_runs(spark, folder):
    """Runs passing the dashboard selection of machines, shifts and period."""
    return _selected(Tables(spark, folder)).select(
        "run_id", "production_date", "shift_id", "machine_id", "product_id",
        "availability", "performance", "quality", "oee",
    )


def cross_filter_events(spark, folder):
    """Events of the selected runs, each event row once."""
    t = Tables(spark, folder)
    return bi.cross_filter_events(_selected(t), t.events)


def cross_filter_runs(spark, folder):
    """Runs with at least one stop for the selected reasons, each run row once."""
    t = Tables(spark, folder)
    return bi.cross_filter_runs(t.fct_production(), t.events, REASON_SELECTION).select(
        "run_id", "production_date", "shift_id", "machine_id", "downtime_min",
        "availability", "performance", "quality", "oee",
    )


def selection_kpis(spark, folder):
    """Headline figures and stop totals of the dashboard selection."""
    t = Tables(spark, folder)
    sel = _selected(t)
    return bi.selection_kpis(sel, bi.cross_filter_events(sel, t.events))


# --- downtime ---------------------------------------------------------------


def unplanned_downtime_forecast(spark, folder):
    """Forecast unplanned stop minutes per machine for the latest eight weeks, next to the real ones.

    The model learns from the weeks before and is kept as a table for coming weeks.
    """
    t = Tables(spark, folder)
    weeks = forecast.machine_weeks(t.runs, t.events, t.reasons)
    first = forecast.first_test_week(t.runs).scalar()
    wh = fresh_folder(spark, "forecast")
    write_table(forecast.train(weeks.where(F.col("week_start") < first)), wh, "models", "unplanned_downtime")
    model = read_table(spark, wh, "models", "unplanned_downtime")
    return forecast.predict(model, weeks.where(F.col("week_start") >= first))


# --- standstills by the clock -------------------------------------------------

def stop_timeline(spark, folder):
    """Standstills per machine from the stop log, overlapping stops merged, kept as a table."""
    wh = fresh_folder(spark, "stop_timeline")
    write_table(standstills.stop_timeline(read_raw(spark, folder, "stop_log")), wh, "marts", "stop_timeline")
    return read_table(spark, wh, "marts", "stop_timeline")


def standstill_by_shift(spark, folder):
    """Minutes that machines stood in each shift of each day, divided at shift changes."""
    timeline = standstills.stop_timeline(read_raw(spark, folder, "stop_log"))
    return standstills.standstill_by_shift(timeline, Tables(spark, folder)["shifts"])


def failure_gaps_by_machine(spark, folder):
    """Clock time between unplanned standstills and to repair, per machine."""
    log = read_raw(spark, folder, "stop_log")
    return standstills.failure_gaps_by_machine(log, Tables(spark, folder).reasons)


# --- checks -----------------------------------------------------------------

def check_unique_keys(spark, folder):
    """Mart key values found on more than one row."""
    t = Tables(spark, folder)
    marts = t.marts()
    # The run fact's key and grain do not depend on the downtime totals.
    marts["fct_production"] = M.with_cycle_time(t.runs.select("run_id", "machine_id"), t.machines)
    return checks.check_unique_keys(marts)


def check_not_null_oee(spark, folder):
    """Run-fact rows whose OEE is NULL."""
    return checks.check_not_null_oee(Tables(spark, folder).scores())


def check_reason_category(spark, folder):
    """Reason categories outside the two accepted spellings."""
    return checks.check_reason_category(Tables(spark, folder).reasons)


def check_run_machine_ref(spark, folder):
    """Run-fact rows whose machine id names no machine."""
    t = Tables(spark, folder)
    return checks.run_ref_check(t.runs, "machine_id", t.machines, "machine_id")


def check_run_product_ref(spark, folder):
    """Run-fact rows whose product id names no product."""
    t = Tables(spark, folder)
    grain = M.with_cycle_time(t.runs.select("run_id", "machine_id", "product_id"), t.machines)
    return checks.run_ref_check(grain, "product_id", t["products"], "product_id")


def check_run_operator_ref(spark, folder):
    """Run-fact rows whose operator id names no operator."""
    t = Tables(spark, folder)
    grain = M.with_cycle_time(t.runs.select("run_id", "machine_id", "operator_id"), t.machines)
    return checks.run_ref_check(grain, "operator_id", t["operators"], "operator_id")


def check_event_machine_ref(spark, folder):
    """Events whose machine id names no machine."""
    t = Tables(spark, folder)
    return checks.event_ref_check(t.events, "machine_id", t.machines, "machine_id")


def check_event_reason_ref(spark, folder):
    """Events whose reason id names no reason."""
    t = Tables(spark, folder)
    return checks.event_ref_check(t.events, "reason_id", t.reasons, "reason_id")


def check_run_balance(spark, folder):
    """Runs whose minutes or piece counts do not add up."""
    return checks.check_run_balance(Tables(spark, folder).fct_production())


def check_event_run(spark, folder):
    """Events without a run, or whose machine or date differs from their run's."""
    t = Tables(spark, folder)
    return checks.check_event_run(t.events, t.runs)


def check_operator_shift(spark, folder):
    """Runs whose operator's home shift differs from the run's shift."""
    t = Tables(spark, folder)
    return checks.check_operator_shift(t.runs, t["operators"])


def check_run_grain(spark, folder):
    """Machine, day and shift combinations held by more than one run row."""
    return checks.check_run_grain(Tables(spark, folder).runs)


def check_oee_range(spark, folder):
    """Run-fact rows whose OEE lies outside 0 to 1."""
    return checks.check_oee_range(Tables(spark, folder).scores())


# --- approximate ------------------------------------------------------------

def approx_duration_quantiles(spark, folder):
    """Approximate median and 90th percentile of stop duration per reason."""
    return approx.duration_quantiles(Tables(spark, folder).events)


def approx_distinct_runs_per_reason(spark, folder):
    """Exact stops and approximate distinct runs hit per reason."""
    return approx.distinct_runs_per_reason(Tables(spark, folder).events)


def approx_oee_median_by_line(spark, folder):
    """Approximate median run OEE per production line."""
    return approx.median_oee_by(Tables(spark, folder).wide_scores(), "production_line")


# --- failures: how they spread over time and what announces them ---------------

def failure_survival(spark, folder):
    """Share of running times per machine that outlast a given time until the next failure."""
    return survival.failure_survival(read_raw(spark, folder, "stop_log"), Tables(spark, folder).reasons)


def stops_before_breakdown(spark, folder):
    """Sequences of stop reasons that often precede long breakdowns, against short failures."""
    fresh_folder(spark, "lead-ups")  # the lead-ups are checkpointed under the shared root
    return precursors.stops_before_breakdown(read_raw(spark, folder, "stop_log"), Tables(spark, folder).reasons)


def changeover_downtime(spark, folder):
    """Planned stop minutes after each change from one product to another, against repeats."""
    t = Tables(spark, folder)
    return changeovers.changeover_downtime(t.runs, t["shifts"], M.downtime_by_run(t.events, t.reasons))


def reconcile_stops(spark, folder):
    """Stops on which the downtime events and the controllers' stop log disagree."""
    return reconcile.reconcile_stops(Tables(spark, folder).events, read_raw(spark, folder, "stop_log"))


def suggest_ids(spark, folder):
    """Unknown ids in the facts, with the catalogue ids that they were probably meant to be."""
    fresh_folder(spark, "ids")  # the unknown ids are checkpointed under the shared root
    values, known = reconcile.id_values(Tables(spark, folder), ID_CATALOGUES)
    found = reconcile.suggest_ids(values, known)
    return found.select("field.table_name", "field.column_name", "value", "suggestion", "distance", "fact_rows")


# --- summaries that answer without the facts ------------------------------------

def oee_quantiles_by_period(spark, folder):
    """Lowest tenth and median of run OEE per month, quarter and in all, from written daily summaries."""
    wh = fresh_folder(spark, "oee_quantiles")
    summaries.refresh_days(Tables(spark, folder).scores(), wh)
    return summaries.quantiles_by_period(summaries.read_days(spark, wh))


def selection_states(spark, folder):
    """Which filter values are selected, possible or excluded under the dashboard selection, with their runs."""
    t, wh = Tables(spark, folder), fresh_folder(spark, "selection")
    summaries.index_selection(t.runs, t.events, wh)
    chosen = {"machine": SELECTION["machines"], "shift": SELECTION["shifts"], "product": SELECTION["products"], "reason": REASON_SELECTION}
    return summaries.selection_states(spark, wh, chosen, SELECTION["period"])


# --- storage: tables, views, CSV --------------------------------------------
#
# These write under a fresh folder of the shared root (``spark.checkpoint.dir``)
# and return what they read back.

def _raw_frames(t: Tables) -> dict:
    return {n: read_raw(t.spark, t.folder, n) for n in RAW_TABLES}


def full_refresh(spark, folder):
    """Write each raw table to layer 'raw' twice; the second write replaces the first."""
    wh = fresh_folder(spark, "full_refresh")
    frames = _raw_frames(Tables(spark, folder))
    for _ in range(2):
        for name, df in frames.items():
            write_table(df, wh, "raw", name)
    return TB.row_counts({n: read_table(spark, wh, "raw", n) for n in frames})


def staging_views(spark, folder):
    """Publish stg_<table> views over the raw tables and describe them."""
    t = Tables(spark, folder)
    views = publish_views({f"stg_{n}": t[n] for n in RAW_TABLES})
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v).alias("view_name"),
            F.lit(",".join(spark.table(v).columns)).alias("columns"),
            "row_count",
        )
        for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(spark, folder):
    """Row count of each raw table, repeats and rows with NULLs included."""
    return TB.row_counts(_raw_frames(Tables(spark, folder)))


def write_partitioned_facts(spark, folder):
    """Write both facts partitioned by production month; count rows per partition."""
    t = Tables(spark, folder)
    wh = fresh_folder(spark, "partitioned_facts")
    facts = {"fct_production": t.fct_production(), "fct_downtime": M.fct_downtime(t.events)}
    parts = []
    for name, df in facts.items():
        month = cal.year_month(F.col("production_date")).alias("year_month")
        write_table(df.select("*", month), wh, "marts", name, partition_by=["year_month"])
        schema = T.StructType(MARTS[name].fields + [T.StructField("year_month", T.StringType())])
        back = read_table(spark, wh, "marts", name, schema)
        parts.append(
            back.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "year_month", "row_count")
        )
    return parts[0].unionByName(parts[1])


def publish_warehouse(spark, folder):
    """Raw tables, staging views and marts under the schemas raw, staging and marts, for SQL."""
    return publish.publish_warehouse(spark, fresh_folder(spark, "published"), _raw_frames(Tables(spark, folder)))


def quarantine_runs(spark, folder):
    """Split incoming runs into a clean table and a quarantine with the failed rules."""
    t = Tables(spark, folder)
    wh = fresh_folder(spark, "quarantine_runs")
    classified = checks.classify_runs(t.runs, t.machines, t["products"], t["operators"])
    clean, quarantined = checks.split_runs(classified)
    write_table(clean, wh, "raw", "production_runs_clean")
    write_table(quarantined, wh, "raw", "production_runs_quarantine")
    return read_table(spark, wh, "raw", "production_runs_quarantine")


def repair_runs(spark, folder):
    """Conform the ids of raw runs, drop repeats and set contradictory versions aside.

    Clean and conflicting runs become a table each; returns the rows of both.
    """
    wh = fresh_folder(spark, "repair_runs")
    repaired = repair.repair_runs(read_raw(spark, folder, "production_runs")).checkpoint(eager=True)
    tables = {"clean": "production_runs", "conflict": "production_runs_conflicts"}
    for status, name in tables.items():
        write_table(repaired.where(F.col("status") == status), wh, "repaired", name)
    clean, conflicts = (read_table(spark, wh, "repaired", n) for n in tables.values())
    return clean.unionByName(conflicts)
