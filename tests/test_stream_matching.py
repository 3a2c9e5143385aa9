"""Events matched to runs and standstill alarms, fed file by file with a stop in between."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from shopfloor.operators import standstills
from shopfloor.schemas import RAW, STOP_LOG
from shopfloor.sources.workspace import fresh_folder
from shopfloor.streaming import alarms, matching

DAY = date(2025, 3, 1)


def feed(spark, rows, schema, cuts):
    """One Parquet file per part of ``rows``."""
    folder = fresh_folder(spark, "feed")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("cuts", [(), (40, 90, 91)])
def test_events_meet_their_runs(spark, cuts):
    rng = random.Random(1)
    day = lambda n: DAY + timedelta(n)
    runs = [(f"R{i % 40}", day(i // 2), *[None] * 9) for i in range(120)] + [(None, day(3), *[None] * 9)]
    runs += runs[:30]
    events = []
    for i in range(150):
        of, arrived = rng.choice(runs), rng.choice([0, 1, 3, 7, 8, 9])
        on = of[1] + timedelta(rng.choice([0, 1, 2]))
        events.append((f"E{i}", of[0] if i % 9 else None, None, on, None, 5, on + timedelta(arrived)))
    events += events[:20]
    known = {(r[0], r[1]) for r in runs if r[0]}

    def status(e):
        if (e[6] - e[3]).days > 7:
            return "late"
        return "matched" if {(e[1], e[3]), (e[1], e[3] - timedelta(1))} & known else "orphan"

    want = Counter((e[0], e[1], e[3], status(e)) for e in events)
    assert {k[3] for k in want} == {"late", "matched", "orphan"}
    end = date(2030, 1, 1)
    events = sorted(events, key=lambda e: e[6]) + [(None, "end", None, end, None, None, end)]
    runs = sorted(runs, key=lambda r: r[1]) + [("-", end, *[None] * 9)]
    kind = "event_id string, run_id string, machine_id string, production_date date, reason_id string, duration_min long, arrived_on date"
    work = fresh_folder(spark, "match")
    sources = feed(spark, events, kind, cuts), feed(spark, runs, RAW["production_runs"], cuts)
    for batches in (1, None, None) if cuts else (None,):
        matching.match_events(spark, *sources, f"{work}/out", f"{work}/ck", 1, batches)
    assert Counter(map(tuple, matching.read_matches(spark, f"{work}/out").collect())) == want


def test_one_alarm_per_long_standstill(spark):
    rng, start = random.Random(2), datetime(2025, 3, 29, 20)  # clocks change in the night
    rows = []
    for i in range(150):
        at = start + timedelta(minutes=rng.randrange(4000))
        rows.append((i, f"M{i % 4}", "R1", at, at + timedelta(minutes=rng.choice([5, 30, 60, 119, 120, 500]))))
    touching = start + timedelta(days=9)
    rows += [(900, "M9", "R1", touching, touching + timedelta(hours=1)), (901, "M9", "R1", touching + timedelta(hours=1), touching + timedelta(hours=2))]
    rows += [rows[0], (902, None, "R1", start, touching), (903, "M1", "R1", start, None)]
    log = spark.createDataFrame(rows, STOP_LOG)
    signals = sorted(map(tuple, alarms.stop_signals(log).collect()), key=lambda s: s[1])
    long = standstills.stop_timeline(log).where("minutes >= 120").collect()
    want = Counter((r.machine_id, r.stopped_at, r.stopped_at + timedelta(hours=2)) for r in long)
    cuts = sorted(rng.sample(range(1, len(signals)), 4)) + [len(signals) - 2]
    folder, work = feed(spark, signals, alarms.SIGNALS, sorted(set(cuts))), fresh_folder(spark, "alarms")
    for batches in (2, None, None):
        alarms.standstill_alarms(spark, folder, f"{work}/out", f"{work}/ck", max_files=1, max_batches=batches)
    assert Counter(map(tuple, alarms.read_alarms(spark, f"{work}/out").collect())) == want and len(want) > 5
    assert ("M9", touching, touching + timedelta(hours=2)) in want


def test_alarms_of_many_machines(spark, monkeypatch):
    """Machines share groups of the state, so its calls don't grow with the catalogue; each keeps its own standstill."""
    monkeypatch.setattr(alarms, "GROUPS", 4)
    begin = datetime(2026, 3, 2, 6)
    at = lambda minutes: begin + timedelta(minutes=minutes)
    stood = {f"M{i}": 100 + i for i in range(60)}  # minutes, M20 is the first to reach two hours
    signals = [(m, at(i), 1) for i, m in enumerate(stood)] + [(m, at(i + stood[m]), -1) for i, m in enumerate(stood)]
    signals = sorted(signals + [("end", at(2000), 1)], key=lambda s: s[1])
    folder, work = feed(spark, signals, alarms.SIGNALS, [70, 100]), fresh_folder(spark, "alarms")
    done = alarms.standstill_alarms(spark, folder, f"{work}/out", f"{work}/ck", max_files=1)
    want = Counter((m, at(i), at(i + 120)) for i, m in enumerate(stood) if stood[m] >= 120)
    assert Counter(map(tuple, alarms.read_alarms(spark, f"{work}/out").collect())) == want
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in done.recentProgress) <= 4
