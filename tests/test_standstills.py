"""Standstills, shifts and failure gaps, recomputed in plain Python from the stop log."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from shopfloor import queries as Q
from shopfloor.operators import standstills
from shopfloor.schemas import RAW, STOP_LOG
from shopfloor.sources.raw import read_raw
from tests.conftest import sf_dir

NIGHT = datetime(2025, 10, 18, 23, 30)  # a clock change in some time zones follows


def at(minutes: float) -> datetime:
    return NIGHT + timedelta(minutes=minutes)


def merged(log, only=None):
    """Per machine, [start, end, stop ids] of its standstills in order."""
    by_machine = defaultdict(list)
    for r in log:
        if r.machine_id is not None and r.restarted_at and r.restarted_at > r.stopped_at:
            if only is None or r.reason_id in only:
                by_machine[r.machine_id].append(r)
    out = {}
    for machine, rows in by_machine.items():
        spans = []
        for r in sorted(rows, key=lambda r: r.stopped_at):
            if spans and r.stopped_at <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], r.restarted_at)
                spans[-1][2].add(r.stop_id)
            else:
                spans.append([r.stopped_at, r.restarted_at, {r.stop_id}])
        out[machine] = spans
    return out


@pytest.fixture(scope="module")
def log(spark):
    return read_raw(spark, sf_dir("odd"), "stop_log").collect()


def minutes(span):
    return (span[1] - span[0]).total_seconds() / 60


def test_timeline(spark, log):
    got = {(r.machine_id, r.stopped_at): (r.restarted_at, r.stops, r.minutes)
           for r in Q.stop_timeline(spark, sf_dir("odd")).collect()}
    want = {(m, s[0]): (s[1], len(s[2]), minutes(s)) for m, spans in merged(log).items() for s in spans}
    assert got == want


def test_standstill_by_shift(spark, log):
    shifts = read_raw(spark, sf_dir("odd"), "shifts").collect()
    want = defaultdict(lambda: [set(), 0.0])
    for machine, spans in merged(log).items():
        for start, end, _ in spans:
            day = start.date() - timedelta(days=1)
            while day <= end.date():
                for s in shifts:
                    opens = datetime(day.year, day.month, day.day) + timedelta(hours=s.start_hour)
                    hours = s.end_hour - s.start_hour + (0 if s.end_hour > s.start_hour else 24)
                    common = min(end, opens + timedelta(hours=hours)) - max(start, opens)
                    if common > timedelta(0):
                        want[day, s.shift_id][0].add(machine)
                        want[day, s.shift_id][1] += common.total_seconds() / 60
                day += timedelta(days=1)
    got = {(r.shift_date, r.shift_id): (r.machines, r.minutes) for r in Q.standstill_by_shift(spark, sf_dir("odd")).collect()}
    assert got.keys() == want.keys()
    for key, (machines, total) in want.items():
        assert got[key][0] == len(machines) and got[key][1] == pytest.approx(total)


def test_failure_gaps(spark, log):
    reasons = read_raw(spark, sf_dir("odd"), "downtime_reasons").collect()
    failures = {r.reason_id for r in reasons if r.reason_category == "Não planejada"}
    got = {r.machine_id: r for r in Q.failure_gaps_by_machine(spark, sf_dir("odd")).collect()}
    want = merged(log, failures)
    assert got.keys() == want.keys()
    for machine, spans in want.items():
        gaps = [(b[0] - a[1]).total_seconds() / 60 for a, b in zip(spans, spans[1:])]
        r = got[machine]
        assert r.failures == len(spans) and r.shortest_gap_min == min(gaps, default=None)
        assert r.mean_gap_min == pytest.approx(sum(gaps) / len(gaps)) if gaps else r.mean_gap_min is None
        assert r.mean_repair_min == pytest.approx(sum(map(minutes, spans)) / len(spans))


def test_stops_over_midnight(spark):
    rows = [
        (1, "M1", "R1", at(0), at(20)), (2, "M1", "R1", at(20), at(45)),     # touch, over midnight
        (3, "M1", "R1", at(40), at(3000)), (4, "M1", "R1", at(1600), at(1601)),  # within, two days on
        (5, "M1", "R1", at(3001), at(3001.5)), (5, "M1", "R1", at(3001), at(3002)),
        (6, "M1", "R1", at(3002), None), (7, None, "R1", at(0), at(9)), (8, "M2", "R1", at(5), at(4)),
    ]
    log = spark.createDataFrame(rows + rows[:3], STOP_LOG)
    got = standstills.stop_timeline(log).orderBy("stopped_at").collect()
    assert [tuple(r) for r in got] == [("M1", at(0), at(3000), 4, 3000.0), ("M1", at(3001), at(3002), 1, 1.0)]
    shifts = spark.createDataFrame([("N", "Night", 22, 6)] * 2, RAW["shifts"])  # listed twice
    nights = standstills.standstill_by_shift(standstills.stop_timeline(log), shifts).orderBy("shift_date").collect()
    assert [tuple(r) for r in nights] == [
        (date(2025, 10, 18), "N", 1, 390.0), (date(2025, 10, 19), "N", 1, 480.0), (date(2025, 10, 20), "N", 1, 211.0),
    ]


def test_stops_meet_one_row_per_day(spark):
    """Both things that a day has to know of earlier days come in one join, and the log is shuffled and sorted once for it."""
    timeline = standstills.merge_stops(read_raw(spark, sf_dir("odd"), "stop_log")).select("machine_id", "stopped_at", "restarted_at", "previous_restart")
    plan = timeline._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_empty_log(spark):
    empty = spark.createDataFrame([], STOP_LOG)
    assert standstills.stop_timeline(empty).count() == 0
