"""Control chart, forecast, failure breakdown, run repair and file export, recomputed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from shopfloor import queries as Q
from shopfloor.operators import forecast, kpis, repair
from shopfloor.schemas import  RAW
from shopfloor.sources.raw import read_raw
from tests.conftest import rows_of, sf_dir

DAY = date(2025, 3, 3)


def test_control_chart(spark):
    values = {"M1": [0.5, 0.5, 0.5, 0.9], "M2": [0.7], "M3": [0.6, 0.6, None]}
    rows = [(m, DAY + timedelta(days=3 * i), v) for m, vs in values.items() for i, v in enumerate(vs)]
    facts = spark.createDataFrame(rows, "machine_id string, production_date date, oee double").selectExpr(
        "*", "oee as availability", "oee as performance", "oee as quality"
    )
    got = defaultdict(list)
    for r in kpis.oee_control_chart(facts).orderBy("production_date").collect():
        got[r.machine_id].append(r)
    assert [len(got[m]) for m in values] == [4, 1, 2]
    high = got["M1"][-1]
    assert high.center == pytest.approx(0.6) and high.upper_limit == pytest.approx(0.6 + 2.66 * 0.4 / 3)
    assert [r.signal for r in got["M1"]] == ["none"] * 4
    assert (got["M2"][0].lower_limit, got["M2"][0].signal) == (None, None)
    assert {r.signal for r in got["M3"]} == {"none"}


def test_control_chart_signals(spark):
    chart = Q.oee_control_chart(spark, sf_dir("odd")).collect()
    days = defaultdict(list)
    for r in sorted(chart, key=lambda r: r.production_date):
        days[r.machine_id].append(r)
    for rows in days.values():
        if len(rows) == 1:
            assert (rows[0].lower_limit, rows[0].signal) == (None, None)
            continue
        oee = [r.oee for r in rows]
        center, moves = sum(oee) / len(oee), [abs(a - b) for a, b in zip(oee, oee[1:])]
        width = 2.66 * sum(moves) / len(moves)
        for r in rows:
            assert (r.center, r.lower_limit) == pytest.approx((center, center - width))
            assert r.signal == ("low" if r.oee < center - width else "high" if r.oee > center + width else "none")


def test_forecast_beats_the_mean(spark):
    rows = Q.unplanned_downtime_forecast(spark, sf_dir("sf0.01")).collect()
    mean = sum(r.actual_minutes for r in rows) / len(rows)
    error = lambda guess: math.sqrt(sum((r.actual_minutes - guess(r)) ** 2 for r in rows) / len(rows))
    assert len({r.week_start for r in rows}) == forecast.TEST_WEEKS
    assert min(r.predicted_minutes for r in rows) >= 0
    assert error(lambda r: r.predicted_minutes) < 0.9 * error(lambda r: mean)


def test_forecast_without_history(spark):
    weeks = spark.createDataFrame([("M1", DAY, 5), ("M2", DAY, 7)], "machine_id string, week_start date, actual_minutes long")
    untrained = forecast.train(weeks.limit(0))
    assert {r.predicted_minutes for r in forecast.predict(untrained, weeks).collect()} == {0.0}
    known = forecast.train(weeks.where("machine_id = 'M1'"))
    assert {r.predicted_minutes for r in forecast.predict(known, weeks).collect()} == {5.0}


def test_repair_runs(spark):
    rows = [
        (" run1", DAY, "t1", "m1 ", "P1", None, 480, 400, 10, 9, 1), ("RUN1", DAY, "T1", "M1", "P1", None, 480, 400, 10, 9, 1),
        ("RUN2", DAY, "T1", "M1", "P1", "ä", 480, 400, 10, 9, 1), ("RUN2", DAY, "T1", "M1", "P1", "ä", 480, 401, 10, 9, 1),
    ]
    runs = spark.createDataFrame(rows, RAW["production_runs"])
    got = {(r.run_id, r.operator_id, r.run_time_min, r.copies, r.status) for r in repair.repair_runs(runs).collect()}
    assert got == {("RUN1", None, 400, 2, "clean"), ("RUN2", "ä", 400, 1, "conflict"), ("RUN2", "ä", 401, 1, "conflict")}
    nameless = [(None, *rows[0][1:]), (None, *rows[3][1:])]
    got = lambda *extra: {r.status for r in repair.repair_runs(spark.createDataFrame([rows[0], *extra], RAW["production_runs"])).where("run_id is null").collect()}
    assert got(*nameless) == {"conflict"} and got(nameless[0]) == {"clean"} and got() == set()
    repaired = Q.repair_runs(spark, sf_dir("odd"))
    assert repaired.selectExpr("sum(copies)").first()[0] == read_raw(spark, sf_dir("odd"), "production_runs").count()
    clean = repaired.where("status = 'clean'").select(*RAW["production_runs"].names)
    again = repair.repair_runs(clean)
    assert again.where("status <> 'clean' or copies <> 1").isEmpty()
    assert Counter(rows_of(again.select(clean.columns))) == Counter(rows_of(clean))
