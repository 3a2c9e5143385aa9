"""Properties of the facts and plans that hold on any input."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shopfloor import queries as Q
from shopfloor.operators import checks
from shopfloor.operators import marts as M
from shopfloor.plans import upserts
from shopfloor.sources.workspace import fresh_folder
from tests.conftest import raw_tables, rows_of, sf_dir


def _multiset(df):
    return sorted(rows_of(df), key=repr)


def test_results_survive_repartitioning(spark):
    t = raw_tables(spark, sf_dir("odd"))
    base = M.fct_production(t["production_runs"], t["machines"], t["downtime_events"],
                            t["downtime_reasons"])
    shuffled = M.fct_production(t["production_runs"].repartition(7), t["machines"],
                                t["downtime_events"].repartition(5), t["downtime_reasons"])
    assert _multiset(base) == _multiset(shuffled)


def test_downtime_split_never_exceeds_total(spark):
    fact = Q.fct_production(spark, sf_dir("odd"))
    bad = fact.where("planned_downtime_min + unplanned_downtime_min > downtime_min "
                     "AND downtime_min >= 0 AND planned_downtime_min >= 0 "
                     "AND unplanned_downtime_min >= 0")
    assert bad.count() == 0


def test_calendar_has_no_gaps(spark):
    rows = Q.dim_dates(spark, sf_dir("odd")).orderBy("date_day").collect()
    days = [r.date_day for r in rows]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_quarantine_and_clean_make_the_input(spark):
    t = raw_tables(spark, sf_dir("odd"))
    classified = checks.classify_runs(t["production_runs"], t["machines"], t["products"],
                                      t["operators"])
    clean, bad = checks.split_runs(classified)
    both = clean.unionByName(bad.drop("reasons"))
    assert _multiset(both) == _multiset(t["production_runs"])
    assert bad.count() > 0


def _batch(rows):
    """Half of the latest events, moved to another run and one minute longer, and some events of runs that keep theirs."""
    return rows.where("production_date >= '2026-06-01'").selectExpr(
        "event_id", "if(hash(event_id) % 2 = 0, 'RUN00000000007', run_id) AS run_id", "machine_id",
        "production_date", "reason_id", "duration_min + 1 AS duration_min",
    )


def test_event_upsert_equals_a_rebuild_even_after_a_stop(spark, monkeypatch):
    t = raw_tables(spark, sf_dir("odd"))
    ev, reasons = t["downtime_events"], t["downtime_reasons"]
    warehouse = fresh_folder(spark, "upserts")
    build = lambda events: M.fct_production(t["production_runs"], t["machines"], events, reasons)
    upserts.write_fact(M.fct_downtime(ev), warehouse, "fct_downtime")
    upserts.write_fact(build(ev), warehouse, "fct_production")
    batch = _batch(ev)

    merge_months = upserts._merge_months

    def stop_at_events(spark, warehouse, name, rows, key):
        if name == "fct_downtime":
            raise KeyboardInterrupt
        merge_months(spark, warehouse, name, rows, key)

    monkeypatch.setattr(upserts, "_merge_months", stop_at_events)
    with pytest.raises(KeyboardInterrupt):
        upserts.upsert_events(spark, warehouse, batch, reasons)
    monkeypatch.undo()
    once = _multiset(upserts.upsert_events(spark, warehouse, batch, reasons))
    kept = M.fct_downtime(ev).join(batch.select("event_id"), "event_id", "left_anti")
    merged = kept.unionByName(M.fct_downtime(batch))
    assert once == _multiset(merged.select(*M.fct_downtime(ev).columns))
    facts = upserts.read_fact(spark, warehouse, "fct_production").drop("year_month")
    assert _multiset(facts) == _multiset(build(merged).select(*facts.columns))
    assert _multiset(upserts.upsert_events(spark, warehouse, batch, reasons)) == once


def test_run_upsert_is_idempotent(spark):
    t = raw_tables(spark, sf_dir("odd"))
    others = (t["machines"], t["downtime_events"], t["downtime_reasons"])
    warehouse = fresh_folder(spark, "upserts")
    upserts.write_fact(M.fct_production(t["production_runs"], *others), warehouse, "fct_production")
    batch = t["production_runs"].where("production_date >= '2026-06-01'")
    once = _multiset(upserts.upsert_runs(spark, warehouse, batch, *others))
    assert _multiset(upserts.upsert_runs(spark, warehouse, batch, *others)) == once


def test_dashboard_filters_reach_the_scan(spark):
    plan = _plan(Q.select_runs(spark, sf_dir("sf0.001")))
    pushed = " ".join(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "In(machine_id" in pushed and "shift_id" in pushed and "production_date" in pushed


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_fixed_catalogues_are_broadcast(spark):
    plan = _plan(Q.downtime_by_run(spark, sf_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_merged_rows_are_computed_once(spark):
    """Keys, months and content of a merge come from the same rows."""
    seen = spark.sparkContext.accumulator(0)

    def key(i):
        seen.add(1)
        return f"E{i}"

    rows = spark.range(7).select(
        F.udf(key, "string")("id").alias("event_id"), F.lit("R1").alias("run_id"), F.lit("M1").alias("machine_id"), F.lit("R201").alias("reason_id"),
        F.lit("2025-03-04").cast("date").alias("production_date"), F.col("id").alias("duration_min"),
    )
    wh = fresh_folder(spark, "merge-once")
    upserts.write_fact(rows.limit(0), wh, "fct_downtime")
    upserts._merge_months(spark, wh, "fct_downtime", rows, "event_id")
    assert seen.value == 7 and upserts.read_fact(spark, wh, "fct_downtime").count() == 7
