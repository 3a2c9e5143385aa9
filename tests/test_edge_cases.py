"""Hand-worked runs, events and calendars with exact expected values.

All rows here are made up for the tests: machines M01 (12 s), M04 (20 s) and
MZ (0 s); M99 does not exist. R01 is planned, R04 and R05 unplanned, R99
unknown; run X99 does not exist.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shopfloor.operators import checks, kpis
from shopfloor.operators import marts as M
from shopfloor.schemas import RAW

MACHINES = [("M01", "Prensa 1", "L1", 12), ("M04", "Prensa 2", "L1", 20), ("MZ", "Zero", "L2", 0)]
REASONS = [("R01", "Setup", "Planejada"), ("R04", "Falha", "Não planejada"),
           ("R05", "Falta", "Não planejada")]
EVENTS = [("E1", "X1", "M01", "R01", 25), ("E2", "X1", "M01", "R04", 35),
          ("E3", "X3", "M04", "R04", 80), ("E4", "X4", "M01", "R05", 480),
          ("E5", "X6", "M99", "R99", 48), ("E6", "X8", "M01", "R01", 743),
          ("E7", "X99", "M01", "R01", 10)]
# run, machine, planned, run time, total, good
RUNS = [("X1", "M01", 480, 420, 2000, 1960), ("X2", "M01", 480, 480, 2280, 2280),
        ("X3", "M04", 480, 400, 1300, 1235), ("X4", "M01", 480, 0, 0, 0),
        ("X5", "M01", 0, 60, 270, 270), ("X6", "M99", 480, 432, 1000, 900),
        ("X7", "MZ", 480, 480, 100, 100), ("X8", "M01", 800, 57, 285, 285),
        ("X9", "M01", 480, 540, 2700, 2700)]
# run: downtime all/planned/unplanned, availability, performance, quality, oee
EXPECTED = {
    "X1": (60, 25, 35, 0.875, 0.9524, 0.98, 0.8167),
    "X2": (0, 0, 0, 1.0, 0.95, 1.0, 0.95),
    "X3": (80, 0, 80, 0.8333, 1.0, 0.95, 0.7916),
    "X4": (480, 0, 480, 0.0, 1.0, None, None),
    "X5": (0, 0, 0, None, 0.9, 1.0, None),
    "X6": (48, 0, 0, 0.9, 1.0, 0.9, 0.81),
    "X7": (0, 0, 0, 1.0, 1.0, 1.0, 1.0),
    "X8": (743, 743, 0, 0.0712, 1.0, 1.0, 0.0712),
    "X9": (0, 0, 0, 1.125, 1.0, 1.0, 1.125),
}
DAY = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def tables(spark):
    runs = spark.createDataFrame(
        [(r, DAY, "T1", m, "P1", "OP1", p, rt, t, g, t - g) for r, m, p, rt, t, g in RUNS],
        RAW["production_runs"],
    )
    events = spark.createDataFrame(
        [(e, r, m, DAY, rs, d) for e, r, m, rs, d in EVENTS], RAW["downtime_events"]
    )
    return {
        "runs": runs,
        "events": events,
        "machines": spark.createDataFrame(MACHINES, RAW["machines"]),
        "reasons": spark.createDataFrame(REASONS, RAW["downtime_reasons"]),
    }


@pytest.fixture(scope="module")
def fact(tables):
    return M.fct_production(tables["runs"], tables["machines"], tables["events"], tables["reasons"])


def test_run_fact_values(fact):
    got = {
        r["run_id"]: (r["downtime_min"], r["planned_downtime_min"], r["unplanned_downtime_min"],
                      r["availability"], r["performance"], r["quality"], r["oee"])
        for r in fact.collect()
    }
    assert got == EXPECTED


def test_checks_on_edge_runs(fact, tables):
    assert {r.run_id for r in checks.check_not_null_oee(fact).collect()} == {"X4", "X5"}
    assert {r.run_id for r in checks.check_oee_range(fact).collect()} == {"X9"}
    miss = checks.check_event_run(tables["events"], tables["runs"]).collect()
    assert [(r.event_id, r.issue) for r in miss] == [("E7", "missing_run")]
    orphan = checks.check_relationship(fact, "machine_id", tables["machines"], "machine_id")
    assert [r.run_id for r in orphan.collect()] == ["X6"]
    unknown = checks.check_relationship(tables["events"], "reason_id", tables["reasons"], "reason_id")
    assert [r.reason_id for r in unknown.collect()] == ["R99"]


def test_run_balance_exact(fact):
    rows = {r.run_id: (r.time_balanced, r.count_balanced)
            for r in checks.check_run_balance(fact).collect()}
    # X5: 60 + 0 != 0; X6: 432 + 48 = 480 passes; X8: 57 + 743 = 800 passes; X9: 540 != 480.
    assert rows == {"X5": (False, True), "X9": (False, True)}


def test_weighted_components_multiply(fact):
    w = kpis.plant_kpis_weighted(fact).first()
    assert w.runs == 7  # not X6 (unknown machine) nor X7 (cycle time 0)
    assert abs(w.availability * w.performance * w.quality - w.oee) < 5e-4


def test_mean_rollup_is_exact(spark):
    df = spark.createDataFrame([(0.0001,), (0.0002,), (None,)], "oee double").selectExpr("oee", "oee AS availability", "oee AS performance", "oee AS quality")
    row = kpis.plant_kpis(df).first()
    # (1 + 2) / 2 = 1.5 ten-thousandths, rounded half away from zero.
    assert row.runs == 3 and row.oee == 0.0002


def test_plant_kpis_on_empty_input(spark, fact):
    row = kpis.plant_kpis(fact.limit(0)).first()
    assert row.runs == 0 and row.oee is None


def test_rollup_levels(fact, tables):
    wide = M.run_scores(tables["runs"], tables["machines"], extra=("production_line",))
    fine = kpis.run_partials(wide, ["production_line", "machine_id"])
    rows = kpis.oee_rollup(fine, "production_line", "machine_id").collect()
    levels = sorted((r.level, r.production_line or "", r.machine_id or "") for r in rows)
    assert ("plant", "", "") in levels and ("line", "", "") in levels
    assert ("machine", "", "M99") in levels
    plants = [r for r in rows if r.level == "plant"]
    assert len(plants) == 1 and plants[0].runs == 9
    empty = kpis.oee_rollup(fine.limit(0), "production_line", "machine_id").collect()
    assert [(r.level, r.runs) for r in empty] == [("plant", 0)]


def test_calendar_leap_year(spark):
    runs = spark.createDataFrame(
        [(dt.date(2024, 2, 28),), (dt.date(2024, 3, 4),), (None,)], "production_date date"
    )
    rows = M.dim_dates(runs).orderBy("date_day").collect()
    assert len(rows) == 6 and rows[1].date_day == dt.date(2024, 2, 29)
    assert [r.day_of_week for r in rows] == [3, 4, 5, 6, 0, 1]
    assert [r.is_weekend for r in rows] == [False, False, False, True, True, False]
    assert rows[0].month_name == "Fevereiro" and rows[-1].month_name == "Março"
    assert rows[0].year_month == "2024-02"


def test_calendar_without_dates(spark):
    runs = spark.createDataFrame([(None,)], "production_date date")
    assert M.dim_dates(runs).count() == 0
    one = spark.createDataFrame([(dt.date(2025, 1, 1),)], "production_date date")
    assert M.dim_dates(one).count() == 1


def test_repeated_reason_counts_per_match(spark):
    reasons = spark.createDataFrame(
        [("R7", "a", "Não planejada"), ("R7", "b", "Não planejada"), ("R8", "c", "Planejada"),
         ("R8", "d", "Nao planejada")],
        RAW["downtime_reasons"],
    )
    events = spark.createDataFrame(
        [("e1", "X", "M", DAY, "R7", 5), ("e2", "X", "M", DAY, "R8", None),
         ("e3", "Y", "M", DAY, "R8", None), ("e4", "Z", "M", DAY, "R8", 4)],
        RAW["downtime_events"],
    )
    got = {r.run_id: tuple(r)[1:] for r in M.downtime_by_run(events, reasons).collect()}
    # X: R7 matches twice (10 unplanned); the NULL-duration R8 event adds a 0
    # planned term through its non-planned row, so planned is 0, not NULL.
    assert got["X"] == (10, 0, 10)
    assert got["Y"] == (None, 0, 0)
    assert got["Z"] == (8, 4, 0)


def test_weighted_method_switch(fact):
    assert kpis.plant_kpis(fact, method="weighted").first() == kpis.plant_kpis_weighted(
        fact
    ).first()
    with pytest.raises(ValueError):
        kpis.oee_by(fact, method="median")


def test_oee_bands_cut_on_exact_values(spark):
    df = spark.createDataFrame([(0.7,), (0.6999,), (1.125,), (None,), (0.0,)], "oee double")
    got = {(r.oee_band, r.runs) for r in kpis.oee_distribution(df).collect()}
    assert got == {(0.7, 1), (0.6, 1), (1.1, 1), (None, 1), (0.0, 1)}
