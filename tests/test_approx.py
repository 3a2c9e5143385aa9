"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from shopfloor import queries as Q
from tests.conftest import raw_tables, sf_dir


def _rank_ok(values, got, q):
    xs = sorted(values)
    n = len(xs)
    if n == 0:
        return got is None
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return any(xs[r - 1] == got for r in range(lo, hi + 1))


def test_duration_quantiles_within_rank_error(spark):
    folder = sf_dir("odd")
    ev = raw_tables(spark, folder)["downtime_events"].select("reason_id", "duration_min").collect()
    groups = defaultdict(list)
    for r in ev:
        groups[r.reason_id].append(r.duration_min)
    out = Q.approx_duration_quantiles(spark, folder).collect()
    assert {r.reason_id for r in out} == set(groups)
    for r in out:
        vals = [v for v in groups[r.reason_id] if v is not None]
        assert r.durations == len(vals)
        assert _rank_ok(vals, r.p50, 0.5), r
        assert _rank_ok(vals, r.p90, 0.9), r


def test_distinct_runs_within_five_percent(spark):
    folder = sf_dir("odd")
    ev = raw_tables(spark, folder)["downtime_events"].select("reason_id", "run_id").collect()
    runs, events = defaultdict(set), defaultdict(int)
    for r in ev:
        events[r.reason_id] += 1
        if r.run_id is not None:
            runs[r.reason_id].add(r.run_id)
    for r in Q.approx_distinct_runs_per_reason(spark, folder).collect():
        exact = len(runs[r.reason_id])
        assert r.events == events[r.reason_id]
        assert abs(r.runs_hit - exact) <= 0.05 * exact, (r, exact)


def test_median_oee_within_rank_error(spark):
    folder = sf_dir("odd")
    wide = Q.production_wide(spark, folder).select("production_line", "oee").collect()
    groups = defaultdict(list)
    for r in wide:
        groups[r.production_line].append(r.oee)
    for r in Q.approx_oee_median_by_line(spark, folder).collect():
        vals = [v for v in groups[r.production_line] if v is not None]
        assert r.scored_runs == len(vals)
        assert _rank_ok(vals, r.median_oee, 0.5)
