"""The run fact and its roll-ups against a row-by-row recomputation in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from shopfloor import queries as Q
from shopfloor.schemas import MONTH_NAMES
from tests.conftest import raw_tables, sf_dir


def r4(x):
    if x is None:
        return None
    y = abs(x * 10000)
    up = math.floor(y) + (y - math.floor(y) >= 0.5)
    return math.copysign(up, x) / 10000 if up else 0.0


def div(a, b):
    return None if a is None or not b else a / b


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def raw(spark, folder):
    return {n: [r.asDict() for r in df.collect()] for n, df in raw_tables(spark, folder).items()}


@pytest.fixture(scope="module")
def fact(raw):
    categories, machines, stops = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for r in raw["downtime_reasons"]:
        categories[r["reason_id"]].append(r["reason_category"])
    for m in raw["machines"]:
        machines[m["machine_id"]].append(m)
    for e in raw["downtime_events"]:
        for category in categories.get(e["reason_id"]) or [None]:
            minutes = e["duration_min"] or 0
            stops[e["run_id"]].update({"all": minutes, category: minutes})
    out = []
    for run in raw["production_runs"]:
        for machine in machines.get(run["machine_id"]) or [{}]:
            cycle, time, pieces = machine.get("ideal_cycle_time_sec"), run["run_time_min"], run["total_count"]
            a = r4(div(time, run["planned_time_min"]))
            possible = None if time is None else div(time * 60.0, cycle)
            p = r4(div(pieces, possible))
            p = 1.0 if p is None else min(p, 1.0)
            q = r4(div(run["good_count"], pieces))
            oee = None if None in (a, q) else r4(a * p * q)
            stop = stops[run["run_id"]]
            minutes = (stop["all"], stop["Planejada"], stop["Não planejada"])
            out.append(run | {"line": machine.get("production_line"), "machine": machine, "cycle": cycle, "minutes": minutes, "ratios": (a, p, q, oee)})
    return out


def test_run_fact(spark, folder, fact):
    got = Counter(
        (r.run_id, r.machine_id, r.downtime_min, r.planned_downtime_min, r.unplanned_downtime_min, r.availability, r.performance, r.quality, r.oee)
        for r in Q.fct_production(spark, folder).collect()
    )
    assert got == Counter((f["run_id"], f["machine_id"], *f["minutes"], *f["ratios"]) for f in fact)


def test_subtotals_add_up(spark, folder, fact):
    rows = Q.oee_subtotals(spark, folder).collect()
    runs = Counter()
    for r in rows:
        runs[r.level] += r.runs
    assert len(runs) == 8 and set(runs.values()) == {len(fact)}
    got = {r.production_line: (r.runs, r.oee) for r in rows if r.level == "production_line"}
    groups = defaultdict(list)
    for f in fact:
        groups[f["line"]].append(f["ratios"][3])
    for line, values in groups.items():
        known = [round(v * 10000) for v in values if v is not None]
        mean = (2 * sum(known) + len(known)) // (2 * len(known)) / 10000 if known else None
        assert got[line] == (len(values), mean)
    plant, = (r for r in rows if r.level == "plant")
    kpis = Q.plant_kpis(spark, folder).first()
    assert (plant.runs, plant.availability, plant.oee) == (kpis.runs, kpis.availability, kpis.oee)


def test_availability_trend(spark, folder, raw):
    weeks = defaultdict(list)
    for r in raw["production_runs"]:
        day = r["production_date"]
        weeks[r["machine_id"], day and day - dt.timedelta(day.weekday())].append((r["run_time_min"], r["planned_time_min"]))
    share = {k: r4(div(sum(a for a, b in v if None not in (a, b)), sum(b for a, b in v if None not in (a, b)))) for k, v in weeks.items()}
    rows = Q.machine_availability_trend(spark, folder).collect()
    assert len(rows) == len(weeks)
    for r in rows:
        before = r.week_start and share.get((r.machine_id, r.week_start - dt.timedelta(7)))
        assert r.availability == share[r.machine_id, r.week_start] and r.runs == len(weeks[r.machine_id, r.week_start])
        assert r.change == (None if None in (before, r.availability) else r4(r.availability - before))


def test_losses_add_up_to_planned_minutes(spark, folder):
    rows = Q.oee_losses_by_machine(spark, folder).collect()
    assert rows
    for r in rows:
        parts = r.availability_loss_min + r.performance_loss_min + r.quality_loss_min + r.productive_min
        assert parts == pytest.approx(r.planned_min, abs=0.001)


def mean4(values):
    """The mean of known four-decimal numbers, rounded to four decimals."""
    known = [round(v * 10000) for v in values if v is not None]
    return (2 * sum(known) + len(known)) // (2 * len(known)) / 10000 if known else None


def means(rows):
    return len(rows), *(mean4([f["ratios"][i] for f in rows]) for i in range(4))


def grouped(rows, key):
    out = defaultdict(list)
    for f in rows:
        out[key(f)].append(f)
    return out


def month_of(f):
    return f["production_date"] and f"{f['production_date']:%Y-%m}"


def weekend(f):
    return f["production_date"] and f["production_date"].weekday() >= 5


BY = {
    "oee_by_machine": lambda f: (f["machine_id"],),
    "oee_by_shift": lambda f: (f["shift_id"],),
    "oee_by_line": lambda f: (f["line"],),
    "oee_by_product": lambda f: (f["product_id"],),
    "oee_by_operator": lambda f: (f["operator_id"],),
    "oee_weekend_split": lambda f: (weekend(f),),
    "oee_by_machine_month": lambda f: (f["machine_id"], month_of(f)),
    "daily_plant_oee": lambda f: (f["production_date"],),
}


@pytest.fixture(scope="module")
def wide(raw, fact):
    """The fact with its product, operator and shift; catalogue ids listed twice repeat the run."""
    rows = fact
    for table, key in (("products", "product_id"), ("operators", "operator_id"), ("shifts", "shift_id")):
        lookup = defaultdict(list)
        for r in raw[table]:
            lookup[r[key]].append(r)
        rows = [f | {table: r} for f in rows for r in lookup.get(f[key]) or [{}]]
    return rows


@pytest.mark.parametrize("name", BY)
def test_mean_ratios_by_group(spark, folder, raw, fact, wide, name):
    got = getattr(Q, name)(spark, folder).collect()
    width = len(BY[name](fact[0]))
    found = Counter((tuple(r)[:width], r.runs, r.availability, r.performance, r.quality, r.oee) for r in got)
    assert found == Counter((key, *means(own)) for key, own in grouped(wide if name in ("oee_by_line", "oee_by_product") else fact, BY[name]).items())
    if name == "oee_by_shift":
        names = {s["shift_id"]: s["shift_name"] for s in raw["shifts"]}
        assert all(r.shift_name == names.get(r.shift_id) for r in got)
    if name == "oee_by_product":
        categories = {p["product_id"]: p["product_category"] for p in raw["products"]}
        assert all(r.product_category == categories.get(r.product_id) for r in got)
    if name == "oee_by_machine":
        assert all(r.gap_to_target == (None if r.oee is None else r4(r.oee - 0.85)) for r in got)
        assert all(r.meets_target == (None if r.oee is None else r.oee >= 0.85) for r in got)


def total(rows, column):
    known = [f[column] for f in rows if f[column] is not None]
    return sum(known) if known else None


def test_line_and_shift(spark, folder, wide):
    got = {(r.production_line, r.shift_id): tuple(r)[2:] for r in Q.oee_by_shift_line(spark, folder).collect()}
    assert got == {k: means(v) for k, v in grouped(wide, lambda f: (f["line"], f["shift_id"])).items()}


def test_pieces_per_month_and_day(spark, folder, fact):
    got = {r[0]: tuple(r)[1:] for r in Q.monthly_trend(spark, folder).collect()}
    assert got == {m: (len(v), total(v, "total_count"), total(v, "good_count"), means(v)[4]) for m, v in grouped(fact, month_of).items()}
    days = {r.production_date: r.pieces for r in Q.daily_plant_oee(spark, folder).collect()}
    assert days == {d: total(v, "total_count") for d, v in grouped(fact, lambda f: f["production_date"]).items()}


def test_bottlenecks(spark, folder, fact):
    plant = means(fact)[1:]
    machines = [(m, means(v)) for m, v in grouped(fact, lambda f: f["machine_id"]).items() if m is not None]
    machines.sort(key=lambda x: (x[1][4] is None, x[1][4], x[0]))
    got = Q.bottlenecks(spark, folder).orderBy("rank").collect()
    for rank, (r, (machine, values)) in enumerate(zip(got, machines), 1):
        gaps = [None if None in (a, b) else r4(a - b) for a, b in zip(values[1:], plant)]
        assert tuple(r) == (rank, machine, *values, *gaps)
    assert len(got) == 2


def test_weighted_by_machine(spark, folder, fact):
    want = {}
    for machine, rows in grouped([f for f in fact if f["cycle"] and f["cycle"] > 0], lambda f: f["machine_id"]).items():
        made = lambda c: sum(f[c] * f["cycle"] for f in rows if f[c] is not None) if any(f[c] is not None for f in rows) else None
        run, planned, pieces, good = total(rows, "run_time_min"), total(rows, "planned_time_min"), made("total_count"), made("good_count")
        minutes = lambda m: m and m * 60
        want[machine] = (len(rows), *(r4(div(a, b)) for a, b in ((run, planned), (pieces, minutes(run)), (good, pieces), (good, minutes(planned)))))
    assert {r[0]: tuple(r)[1:] for r in Q.oee_weighted_by_machine(spark, folder).collect()} == want


def chosen(f):
    lo, hi = (dt.date.fromisoformat(d) for d in Q.SELECTION["period"])
    day = f["production_date"]
    return f["machine_id"] in Q.SELECTION["machines"] and f["shift_id"] in Q.SELECTION["shifts"] and bool(day) and lo <= day <= hi


def test_selection(spark, folder, raw, fact):
    runs = [f for f in fact if chosen(f)]
    ids = {f["run_id"] for f in runs}
    look = lambda f: (f["run_id"], f["production_date"], f["shift_id"], f["machine_id"], f["product_id"], *f["ratios"])
    assert Counter(map(tuple, Q.select_runs(spark, folder).collect())) == Counter(map(look, runs))
    events = [e for e in raw["downtime_events"] if e["run_id"] in ids]
    columns = ("event_id", "run_id", "machine_id", "reason_id", "production_date", "duration_min")
    assert Counter(map(tuple, Q.cross_filter_events(spark, folder).collect())) == Counter(tuple(e[c] for c in columns) for e in events)
    kpis = tuple(Q.selection_kpis(spark, folder).first())
    assert kpis == (*means(runs), len(events), sum(e["duration_min"] or 0 for e in events))
    hit = {e["run_id"] for e in raw["downtime_events"] if e["reason_id"] in Q.REASON_SELECTION} - {None}
    look = lambda f: (f["run_id"], f["production_date"], f["shift_id"], f["machine_id"], f["minutes"][0], *f["ratios"])
    assert Counter(map(tuple, Q.cross_filter_runs(spark, folder).collect())) == Counter(look(f) for f in fact if f["run_id"] in hit)


def test_production_wide(spark, folder, wide):
    want = Counter()
    for f in wide:
        day, p = f["production_date"], f["products"]
        calendar = (f"{day:%Y-%m}", MONTH_NAMES[day.month - 1], day.isoweekday() % 7, weekend(f)) if day else (None,) * 4
        names = (f["machine"].get("machine_name"), f["line"], p.get("product_name"), p.get("product_category"), f["operators"].get("operator_name"), f["shifts"].get("shift_name"))
        want[f["run_id"], *f["minutes"], *f["ratios"], *names, *calendar] += 1
    minutes = ("downtime_min", "planned_downtime_min", "unplanned_downtime_min", "availability", "performance", "quality", "oee")
    got = Q.production_wide(spark, folder)
    got = got.select("run_id", *minutes, *got.columns[got.columns.index("machine_name"):])
    assert Counter(map(tuple, got.collect())) == want


def dates(raw):
    days = [r["production_date"] for r in raw["production_runs"] if r["production_date"]]
    return [min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)]


def test_calendar(spark, folder, raw):
    got = [tuple(r) for r in Q.dim_dates(spark, folder).orderBy("date_day").collect()]
    assert got == [
        (d, d.year, d.month, d.day, f"{d:%Y-%m}", MONTH_NAMES[d.month - 1], d.isoweekday() % 7, d.weekday() >= 5) for d in dates(raw)
    ]
