"""Jobs that carry a new load into written tables by finding out what it changes."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import history
from shopfloor.operators import marts as M
from shopfloor.operators.differences import changed_keys, differing_groups, semi_join
from shopfloor.plans import upserts
from shopfloor.schemas import RAW, columns
from shopfloor.sources.tables import read_table, write_table
from shopfloor.sources.workspace import shared_root

#: Tables that the run fact is made of.
SOURCES = ("production_runs", "machines", "downtime_events", "downtime_reasons")
RAW_LAYER, HISTORY_LAYER = "raw", "history"


def write_load(load: dict[str, DataFrame], warehouse: str) -> None:
    """Keep the tables of a load as the ones that the written run fact shows."""
    for name in SOURCES:
        write_table(load[name].select(*columns(RAW[name])), warehouse, RAW_LAYER, name)


def first_load(load: dict[str, DataFrame], warehouse: str) -> None:
    """Write the run fact of a load by month, to be refreshed by later loads."""
    upserts.write_fact(M.fct_production(*(load[n] for n in SOURCES)), warehouse, "fct_production")
    write_load(load, warehouse)


def changed_runs(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Run ids whose fact rows can differ between two loads.

    These are the runs with a changed row or event of their own, those on a machine whose
    catalogue rows changed, and those with a stop for a reason whose catalogue rows changed.
    """
    ids = lambda df: df.select("run_id")
    changed = lambda name, key, within=None: changed_keys(old[name], new[name], key, within)
    runs, events = new["production_runs"], new["downtime_events"]
    parts = [
        changed("production_runs", "run_id", "production_date"),
        changed("downtime_events", "run_id", "production_date"),
        ids(semi_join(runs, changed("machines", "machine_id"))),
        ids(semi_join(events, changed("downtime_reasons", "reason_id"))),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def month_counts(spark: SparkSession, warehouse: str) -> dict[str | None, int]:
    """Rows of the written run fact per production month."""
    fact = upserts.read_fact(spark, warehouse, "fct_production")
    return dict(map(tuple, fact.groupBy(upserts.MONTH).count().collect()))


def refresh_run_fact(spark: SparkSession, warehouse: str, load: dict[str, DataFrame]) -> DataFrame:
    """Make the written run fact that of ``load``, rewriting only months whose rows differ.

    The load is compared with the one before, which the warehouse keeps. Only runs that can
    have changed are scored again and compared with their written rows. The load is kept
    last, so a stopped refresh is finished by the next one. Returns per ``year_month``
    its ``row_count`` afterwards and whether it ``changed``.
    """
    shared_root(spark)
    load = {n: load[n].select(*columns(RAW[n])) for n in SOURCES}
    before = {n: read_table(spark, warehouse, RAW_LAYER, n, RAW[n]) for n in SOURCES}
    ids = changed_runs(before, load).checkpoint()
    written = upserts.read_fact(spark, warehouse, "fct_production")
    runs, machines, events, reasons = (load[n] for n in SOURCES)
    fresh = M.fct_production(semi_join(runs, ids), machines, semi_join(events, ids), reasons)
    fresh = upserts.with_month(fresh).checkpoint()
    months = [r[0] for r in differing_groups(semi_join(written, ids), fresh, upserts.MONTH).collect()]
    counts = dict.fromkeys(month_counts(spark, warehouse), 0)
    if months:
        touched = lambda df: df.where(upserts.in_months(months))
        content = semi_join(touched(written), ids, "left_anti").unionByName(touched(fresh))
        upserts.replace_months(spark, warehouse, "fct_production", content, months)
    if not ids.isEmpty():
        write_load(load, warehouse)
    counts |= month_counts(spark, warehouse)
    rows = [(month, n, month in months) for month, n in counts.items()]
    return spark.createDataFrame(rows, "year_month string, row_count long, changed boolean")


def record_machines(spark: SparkSession, warehouse: str, export: DataFrame, since: date | None = None) -> DataFrame:
    """Add an export of the machine catalogue to its written history and return the history.

    Without ``since`` the history begins anew with this export.
    """
    shared_root(spark)
    if since is None:
        versions = history.first_versions(export)
    else:
        versions = history.add_export(read_history(spark, warehouse), export, since).checkpoint()
    write_table(versions, warehouse, HISTORY_LAYER, "machines")
    return read_history(spark, warehouse)


def read_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, HISTORY_LAYER, "machines")
