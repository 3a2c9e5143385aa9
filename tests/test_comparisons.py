"""Changeovers, reconciled stops, suggested ids, daily summaries, filter states and level shifts, in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor import queries as Q
from shopfloor.operators import levels, reconcile
from shopfloor.plans import summaries
from shopfloor.sources.raw import read_raw
from shopfloor.sources.workspace import fresh_folder
from tests.conftest import raw_tables, sf_dir

ODD = "odd"


@pytest.fixture(scope="module")
def raw(spark):
    return {n: df.collect() for n, df in raw_tables(spark, sf_dir(ODD)).items()}


def test_changeovers(spark, raw):
    hours = {s.shift_id: s.start_hour for s in raw["shifts"]}
    planned = {r.run_id: r.planned_downtime_min or 0 for r in Q.downtime_by_run(spark, sf_dir(ODD)).collect()}
    runs = {(r.machine_id, r.production_date, hours[r.shift_id], r.run_id, r.product_id, r.shift_id) for r in raw["production_runs"]
            if r.machine_id and r.production_date and r.product_id and r.shift_id in hours}
    pairs, machines, before = defaultdict(list), defaultdict(set), {}
    for machine, _, _, run, product, _ in sorted(runs):
        if machine in before:
            pairs[before[machine], product].append(planned.get(run, 0))
            machines[before[machine], product].add(machine)
        before[machine] = product
    mean = lambda pair: sum(pairs[pair]) / len(pairs[pair]) if pair in pairs else None
    want = {p: (len(m), len(machines[p]), mean(p), mean((p[1], p[1]))) for p, m in list(pairs.items())}
    got = {(r[0], r[1]): tuple(r)[2:] for r in Q.changeover_downtime(spark, sf_dir(ODD)).collect()}
    assert got.keys() == want.keys() and all(got[p] == pytest.approx(want[p]) for p in want)


def test_reconciled_stops(spark, raw):
    sides = defaultdict(lambda: (set(), set()))
    for e in raw["downtime_events"]:
        sides[e.event_id][0].add((e.machine_id, e.reason_id, e.duration_min))
    for r in read_raw(spark, sf_dir(ODD), "stop_log").collect():
        if r.stop_id >= 0:
            minutes = r.restarted_at and (r.restarted_at - r.stopped_at) / timedelta(minutes=1)
            sides[f"EVT{r.stop_id:012d}"][1].add((r.machine_id, r.reason_id, minutes))
    want = {}
    for key, (events, log) in sides.items():
        issues = ["not_logged"] * (not log) + ["no_event"] * (not events)
        if events and log:
            for i, name in enumerate(("machine", "reason", "minutes")):
                same = {e[i] for e in events} & {r[i] for r in log}
                issues += [name] * (not (same - {None} if name == "minutes" else same))
        if issues:
            most = lambda side: max((s[2] for s in side if s[2] is not None), default=None)
            want[key] = (issues, most(events), most(log))
    assert {r[0]: tuple(r)[1:] for r in Q.reconcile_stops(spark, sf_dir(ODD)).collect()} == want


def edits(a, b):
    @lru_cache(None)
    def d(i, j):
        if not i or not j:
            return i + j
        return min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return d(len(a), len(b))


def test_suggested_ids(spark, raw):
    want = Counter()
    for (table, column), other in Q.ID_CATALOGUES.items():
        known = {r[column] for r in raw[other]} - {None}
        for value, n in Counter(r[column] for r in raw[table]).items():
            if value is not None and value not in known:
                distance = {k: edits(value, k) for k in known}
                least = min(distance.values())
                for k in [k for k in known if distance[k] == least] if least <= 2 else [None]:
                    want[table, column, value, k, least if k else None, n] += 1
    assert Counter(map(tuple, Q.suggest_ids(spark, sf_dir(ODD)).collect())) == want


def test_quantiles_from_daily_summaries(spark):
    rng, wh = np.random.default_rng(1), fresh_folder(spark, "days")
    rows = [(date(2025, 1, 1) + timedelta(int(d)), round(float(x), 4)) for d, x in zip(rng.integers(0, 120, 3000), rng.beta(5, 3, 3000))]
    rows += [(None, 0.5), (date(2025, 1, 3), None), (date(2026, 1, 1), None)]
    facts = spark.createDataFrame(rows, "production_date date, oee double")
    assert summaries.refresh_days(facts, wh) == len({d for d, x in rows if d and x is not None})
    assert summaries.refresh_days(facts.repartition(5), wh) == 0

    def check(rows):
        groups = defaultdict(list)
        for d, x in rows:
            if d and x is not None:
                for period in (f"{d:%Y-%m}", f"{d.year}-Q{(d.month + 2) // 3}", "all"):
                    groups[period].append(x)
        at = lambda v, share: sorted(v)[math.ceil(len(v) * share / 100) - 1]
        got = {r.period: (r.runs, r.p10, r.p50) for r in summaries.quantiles_by_period(summaries.read_days(spark, wh)).collect()}
        assert got == {p: (len(v), at(v, 10), at(v, 50)) for p, v in groups.items()}

    check(rows)
    fewer = [r for r in rows if r[0] != date(2025, 1, 5)] + [(date(2025, 2, 1), 0.1234)]
    assert summaries.refresh_days(spark.createDataFrame(fewer, facts.schema), wh) == 2
    check(fewer)


@pytest.mark.parametrize("reasons, products", [(Q.REASON_SELECTION, None), (None, ["P00000003", "P00000009"])])
def test_filter_states(spark, raw, reasons, products):
    wh, run_reasons = fresh_folder(spark, "selection"), defaultdict(set)
    for e in raw["downtime_events"]:
        if e.run_id and e.reason_id:
            run_reasons[e.run_id].add(e.reason_id)
    chosen = {"machine": Q.SELECTION["machines"], "shift": Q.SELECTION["shifts"], "product": products, "reason": reasons}
    counts, (first, last) = Counter(), map(date.fromisoformat, Q.SELECTION["period"])
    values = {("reason", e.reason_id) for e in raw["downtime_events"] if e.reason_id}
    for r in raw["production_runs"]:
        own = {"machine": {r.machine_id}, "shift": {r.shift_id}, "product": {r.product_id}, "reason": run_reasons[r.run_id]}
        values |= {(f, v) for f, vs in own.items() if f != "reason" for v in vs if v}
        if r.production_date and first <= r.production_date <= last:
            for field in own:
                if all(chosen[f] is None or own[f] & set(chosen[f]) for f in own if f != field):
                    counts.update((field, v) for v in own[field] if v)
    state = lambda f, v: "selected" if v in (chosen[f] or ()) else "excluded" if not counts[f, v] else "alternative" if chosen[f] else "possible"
    summaries.index_selection(*(read_raw(spark, sf_dir(ODD), n) for n in ("production_runs", "downtime_events")), wh)
    got = summaries.selection_states(spark, wh, chosen, Q.SELECTION["period"]).collect()
    assert {tuple(r) for r in got} == {(f, v, counts[f, v], state(f, v)) for f, v in values} and len(got) == len(values)
    if reasons:
        assert {tuple(r) for r in Q.selection_states(spark, sf_dir(ODD)).collect()} == {tuple(r) for r in got}


def test_level_shifts(spark):
    rng, start = np.random.default_rng(3), date(2025, 1, 1)
    series = {"flat": np.full(90, 0.7), "noise": 0.6 + rng.normal(0, 0.02, 200), "two": np.r_[np.full(50, 0.8), np.full(40, 0.6), np.full(60, 0.75)] + rng.normal(0, 0.02, 150), "one": np.array([0.5])}
    rows = [(m, start + timedelta(2 * i), float(x)) for m, v in series.items() for i, x in enumerate(v)]
    daily = spark.createDataFrame(rows, "machine_id string, production_date date, oee double").repartition(3)
    got = defaultdict(list)
    for r in levels.level_shifts(daily).orderBy("machine_id", "from_date").collect():
        got[r.machine_id].append(r)
    assert {m: [r.days for r in rs] for m, rs in got.items()} == {"flat": [90], "noise": [200], "two": [50, 40, 60], "one": [1]}
    a, b, _ = got["two"]
    assert (a.change, a.to_date, b.from_date) == (None, start + timedelta(98), start + timedelta(100))
    assert b.change == pytest.approx(series["two"][50:90].mean() - series["two"][:50].mean())
    assert levels.level_shifts(daily.limit(0)).count() == 0


def test_ids_lose_as_many_characters_as_needed(spark):
    """An id one edit away ends the search; only the others are compared with two characters less."""
    table = lambda *ids: spark.createDataFrame([("f", i) for i in ids], "field string, value string")
    got = reconcile.suggest_ids(table("M12", "M55x", "Q9999", "M11"), table("M11", "M13", "M23", "M5")).collect()
    assert {(r.value, r.suggestion, r.distance) for r in got} == {("M12", "M11", 1), ("M12", "M13", 1), ("M55x", "M5", 2), ("Q9999", None, None)}
    forms = spark.range(1).select(reconcile._shortened(F.lit("abc"), 1).alias("x")).first().x
    assert sorted(forms) == ["ab", "abc", "ac", "bc"]


def test_stops_move_as_plain_rows(spark):
    plan = reconcile.reconcile_stops(read_raw(spark, sf_dir(ODD), "downtime_events"), read_raw(spark, sf_dir(ODD), "stop_log"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and plan.rindex("collect_set") < plan.index("Exchange")
