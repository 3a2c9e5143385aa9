"""Catalogue history, refreshes that rewrite only what changed, and tables published by name."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from shopfloor.operators import history
from shopfloor.operators import marts as M
from shopfloor.operators.differences import changed_keys, differing_groups
from shopfloor.plans import incremental, publish, upserts
from shopfloor.schemas import MARTS, RAW, columns
from shopfloor.sources import fs
from shopfloor.sources.workspace import fresh_folder
from tests.conftest import raw_tables, sf_dir

A, B = date(2025, 8, 1), date(2026, 2, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark, sf_dir("odd"))


def counted(df):
    return Counter(map(tuple, df.collect()))


def machines(spark, *rows):
    return spark.createDataFrame([(m, name, "L", c) for m, name, c in rows], RAW["machines"])


def test_versions_of_machines(spark):
    wh = fresh_folder(spark, "history")
    first = machines(spark, ("M1", "a", 10), ("M1", "b", 10), ("M2", "c", 20), ("M3", "d", 30), ("M4", None, None))
    second = machines(spark, ("M1", "b", 10), ("M1", "a", 10), ("M2", "c", 18), ("M4", None, None), ("M5", "e", 5))
    incremental.record_machines(spark, wh, first)
    got = incremental.record_machines(spark, wh, second, A)
    want = Counter({
        ("M1", "a", None, None): 1, ("M1", "b", None, None): 1, ("M2", "c", None, A): 1, ("M2", "c", A, None): 1,
        ("M3", "d", None, A): 1, ("M4", None, None, None): 1, ("M5", "e", A, None): 1,
    })
    look = lambda df: counted(df.select("machine_id", "machine_name", "valid_from", "valid_to"))
    assert look(got) == want
    assert look(incremental.record_machines(spark, wh, second, A)) == want  # nothing new
    back = look(incremental.record_machines(spark, wh, first.where("machine_id != 'M1'"), B))
    assert back["M2", "c", A, B] == back["M2", "c", B, None] == back["M1", "a", None, B] == 1 and sum(back.values()) == 9


def test_runs_meet_the_catalogue_of_their_day(spark, raw):
    runs, events, reasons = raw["production_runs"], raw["downtime_events"], raw["downtime_reasons"]
    exports = [(None, raw["machines"])]
    for since in (A, B):
        exports.append((since, exports[-1][1].selectExpr("machine_id", "machine_name", "production_line", "ideal_cycle_time_sec * 9 div 10 as ideal_cycle_time_sec")))
    versions = history.first_versions(exports[0][1])
    for since, export in exports[1:]:
        versions = history.add_export(versions, export, since)
    got = history.fct_production_by_date(runs, versions, events, reasons)
    want = Counter()
    for (since, export), (until, _) in zip(exports, [*exports[1:], (None, None)]):
        day = "true" if since is None else f"production_date >= '{since}'"
        day = f"({day}) and production_date < '{until}'" if until else f"({day}) or production_date is null"
        want += counted(M.fct_production(runs.where(day), export, events, reasons))
    assert counted(got) == want


def test_differences_count_rows_and_nulls(spark):
    kind = "k string, a long, b long"
    old = spark.createDataFrame([("x", 1, None), ("y", 1, 1), ("y", 1, 1), ("z", 2, 2), (None, 5, 5), ("same", 1, None)], kind)
    new = spark.createDataFrame([("x", None, 1), ("y", 1, 1), ("z", 2, 2), (None, 5, 6), ("same", 1, None), ("new", 0, 0)], kind)
    assert {r.k for r in differing_groups(old, new, "k").collect()} == {"x", "y", None, "new"}
    assert {r.k for r in changed_keys(old, new, "k", "a").collect()} == {"x", "y", None, "new"}
    assert differing_groups(old, old, "k").isEmpty()


def modified(folder, spark):
    """When each month of the run fact was written."""
    root = f"{folder}/marts/fct_production"
    jvm = spark.sparkContext._jvm
    entries = fs._fs(spark, root)[0].listStatus(jvm.org.apache.hadoop.fs.Path(root))
    return {e.getPath().getName(): e.getModificationTime() for e in entries if e.isDirectory()}


def test_refresh_equals_a_full_rebuild(spark, raw):
    wh = fresh_folder(spark, "refresh")
    new = {n: raw[n] for n in incremental.SOURCES}
    runs, events = new["production_runs"], new["downtime_events"]
    old = new | {
        "production_runs": runs.where("production_date is null or date_format(production_date, 'yyyy-MM') != '2025-07'").unionByName(
            runs.where("production_date = '2025-09-02'").limit(2)),
        "downtime_events": events.where("duration_min is null or production_date != '2025-05-06'"),
    }
    incremental.first_load(old, wh)
    look = lambda: counted(upserts.read_fact(spark, wh, "fct_production").select(*columns(MARTS["fct_production"])))
    before, times = look(), modified(wh, spark)
    rebuilt = M.fct_production(*(new[n] for n in incremental.SOURCES))
    want = counted(rebuilt)
    got = {r.year_month: (r.row_count, r.changed) for r in incremental.refresh_run_fact(spark, wh, new).collect()}
    assert look() == want != before
    month = lambda row: row[1] and f"{row[1]:%Y-%m}"
    differ = {month(row) for row in (want - before) + (before - want)}
    assert {"2025-05", "2025-07", "2025-09"} <= differ and {m for m, (_, changed) in got.items() if changed} == differ
    sizes = Counter()
    for row, n in want.items():
        sizes[month(row)] += n
    assert {m: n for m, (n, _) in got.items()} == sizes
    same = {k: v for k, v in modified(wh, spark).items() if times.get(k) == v}
    assert {f"year_month={m or upserts.NULL_PARTITION}" for m in set(got) - differ} == set(same)
    again = incremental.refresh_run_fact(spark, wh, {n: df.repartition(3) for n, df in new.items()}).collect()
    assert not any(r.changed for r in again) and look() == want


def test_a_month_without_runs_stays_in_the_report(spark, raw):
    wh = fresh_folder(spark, "refresh")
    load = {n: raw[n] for n in incremental.SOURCES}
    load["production_runs"] = load["production_runs"].where("production_date between '2025-06-20' and '2025-07-10'")
    incremental.first_load(load, wh)
    rest = load | {"production_runs": load["production_runs"].where("production_date < '2025-07-01'")}
    got = {r.year_month: (r.row_count, r.changed) for r in incremental.refresh_run_fact(spark, wh, rest).collect()}
    assert got["2025-07"] == (0, True) and got["2025-06"][0] > 0 and not got["2025-06"][1]


def test_published_by_name(spark, raw):
    wh = fresh_folder(spark, "published")
    first = publish.publish_warehouse(spark, wh, raw).collect()
    assert len(first) == 22 and {r.kind for r in first if r.schema_name == "staging"} == {"view"}
    assert counted(spark.sql("SELECT * FROM marts.fct_production")) == counted(M.build_marts(raw)["fct_production"])
    assert counted(spark.sql("SELECT * FROM raw.machines")) == counted(raw["machines"])
    other = publish.publish_warehouse(spark, fresh_folder(spark, "published"), raw | {"machines": raw["machines"].limit(3)}).collect()
    assert {(r.schema_name, r.table_name): r.row_count for r in other}["staging", "stg_machines"] == 3
    assert sorted(publish.publish_warehouse(spark, wh, raw).collect()) == sorted(first)


def test_batches_need_keys(spark, raw):
    runs = raw["production_runs"].limit(2).selectExpr("* except (run_id)", "cast(null as string) as run_id")
    with pytest.raises(ValueError, match="run_id"):
        upserts.upsert_runs(spark, "unused", runs, raw["machines"], raw["downtime_events"], raw["downtime_reasons"])
