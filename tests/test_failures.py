"""Survival of running machines and lead-ups of breakdowns, recomputed in plain Python from the stop log."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shopfloor import queries as Q
from shopfloor.operators import precursors
from shopfloor.sources.raw import read_raw
from tests.conftest import sf_dir
from tests.test_standstills import merged, minutes


@pytest.fixture(scope="module")
def log(spark):
    return read_raw(spark, sf_dir("odd"), "stop_log").collect()


@pytest.fixture(scope="module")
def failures(spark, log):
    reasons = read_raw(spark, sf_dir("odd"), "downtime_reasons").collect()
    return merged(log, {r.reason_id for r in reasons if r.reason_category == "Não planejada"})


def test_survival(spark, log, failures):
    latest, want = max(r.stopped_at for r in log), {}
    for machine, spans in failures.items():
        gaps = [(b[0] - a[1]).total_seconds() / 60 for a, b in zip(spans, spans[1:])]
        still = (latest - spans[-1][1]).total_seconds() / 60
        times, share = gaps + [still] * (still > 0), 1.0
        for length, n in sorted(Counter(gaps).items()):
            at_risk = sum(t >= length for t in times)
            share *= 1 - n / at_risk
            want[machine, at_risk] = (length, n, pytest.approx(share, abs=1e-9))
    got = {(r.machine_id, r.at_risk): (r.minutes, r.failures, r.survival) for r in Q.failure_survival(spark, sf_dir("odd")).collect()}
    assert got == want and len(got) > 1000


def contains(steps, pattern):
    """Whether the reasons of ``pattern`` occur in order, each at a later time."""
    last = None
    for reason in pattern:
        later = [t for t, r in steps if r == reason and (last is None or t > last)]
        if not later:
            return False
        last = min(later)
    return True


def test_stops_before_breakdown(spark, log, failures):
    stops = defaultdict(set)
    for r in log:
        if r.machine_id and r.reason_id:
            stops[r.machine_id].add((r.stopped_at, r.reason_id))
    cases = {True: [], False: []}
    for machine, spans in failures.items():
        by_day = defaultdict(list)
        for t, reason in stops[machine]:
            by_day[t.date()].append((t, reason))
        for span in spans:
            near = by_day[span[0].date()] + by_day[span[0].date() - timedelta(1)]
            cases[minutes(span) >= 120].append([s for s in near if timedelta(0) < span[0] - s[0] <= timedelta(1)])
    least = max(20, 0.1 * len(cases[True]))
    reasons, level, want = {r.reason_id for r in log if r.reason_id}, [()], {}
    while level:  # a frequent pattern only extends a frequent one
        longer = [p + (r,) for p in level for r in reasons]
        counts = {p: sum(contains(c, p) for c in cases[True]) for p in longer}
        level = [p for p, n in counts.items() if n >= least]
        want |= {p: counts[p] for p in level}
    got = {tuple(r.pattern): r for r in Q.stops_before_breakdown(spark, sf_dir("odd")).collect()}
    assert {p: r.breakdowns for p, r in got.items()} == want and any(len(p) > 1 for p in want)
    for p in sorted(want, key=lambda p: (-len(p), p))[:12]:
        short = sum(contains(c, p) for c in cases[False])
        assert got[p].short_failures == short
        assert got[p].lift == pytest.approx(want[p] / len(cases[True]) / (short / len(cases[False])))


def test_patterns_of_made_up_steps(spark):
    steps = [[["a"], ["b", "c"], ["a"]], [["b", "c"]], [["c"], ["b"]], []]
    patterns = [("a",), ("b",), ("a", "a"), ("b", "c"), ("c", "b"), ("a", "c", "a"), ("x",)]
    assert precursors.containing(patterns, steps).tolist() == [1, 3, 1, 0, 1, 1, 0]
    df = spark.createDataFrame([(s,) for s in steps], "steps array<array<string>>")
    assert {tuple(r.pattern): r.freq for r in precursors.frequent_patterns(df, 2).collect()} == {("b",): 3, ("c",): 3}
    assert precursors.frequent_patterns(df.limit(0), 1).count() == 0


def test_lead_ups_over_midnight(spark):
    """Stops up to 30 hours before, from any of three days; the join gives a row per failure, not per stop."""
    rows = [("M1", "2025-03-01 23:00:00", "a"), ("M1", "2025-03-02 12:00:00", "c"), ("M1", "2025-03-02 12:00:00", "b"), ("M1", "2025-03-02 12:00:00", "b"),
            ("M1", "2025-03-03 04:59:00", "d"), ("M1", "2025-03-03 05:00:00", "e"), ("M1", "2025-03-01 22:59:00", "x"), ("M2", "2025-03-03 04:00:00", "y")]
    log = spark.createDataFrame(rows, "machine_id string, at string, reason_id string").selectExpr("machine_id", "cast(at as timestamp_ntz) stopped_at", "reason_id")
    failures = log.where("reason_id in ('e', 'x')").select("machine_id", "stopped_at", "reason_id")
    got = precursors.lead_ups(log, failures, 30)
    assert {r.reason_id: r.steps for r in got.collect()} == {"e": [["a"], ["b", "c"], ["d"]], "x": []}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_without_stops(spark):
    log, reasons = (read_raw(spark, sf_dir("odd"), n).limit(0) for n in ("stop_log", "downtime_reasons"))
    assert precursors.stops_before_breakdown(log, reasons).count() == 0
