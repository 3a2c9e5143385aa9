"""Merge correction batches into the written facts.

The facts are stored partitioned by production month (``year_month``). A
merge rewrites only the months it touches: the months of the batch rows and
the months that hold a row the batch replaces. Untouched months are neither
read in full nor written. The new content of the touched months is
checkpointed to the shared folder before it replaces them, which cuts its
lineage from the files being replaced. Merging the same batch again gives the
same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import calendar as cal
from shopfloor.operators import marts as M
from shopfloor.operators import merge
from shopfloor.operators.differences import semi_join
from shopfloor.schemas import MARTS, columns
from shopfloor.sources import fs
from shopfloor.sources.tables import table_path, write_table
from shopfloor.sources.workspace import shared_root

MART_LAYER = "marts"
MONTH = "year_month"
# Folder name Spark gives the partition of a NULL value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _schema(name: str) -> T.StructType:
    return T.StructType(MARTS[name].fields + [T.StructField(MONTH, T.StringType())])


def with_month(df: DataFrame) -> DataFrame:
    return df.select(*df.columns, cal.year_month(F.col("production_date")).alias(MONTH))


def write_fact(df: DataFrame, warehouse: str, name: str) -> None:
    """Write a fact partitioned by production month, replacing every month."""
    write_table(with_month(df.select(*columns(MARTS[name]))), warehouse, MART_LAYER, name,
                partition_by=[MONTH])


def read_fact(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A month-partitioned fact, with its ``year_month`` column."""
    return spark.read.schema(_schema(name)).parquet(table_path(warehouse, MART_LAYER, name))


def _partition_folder(month) -> str:
    return f"{MONTH}={month if month is not None else NULL_PARTITION}"


def in_months(months: list) -> Column:
    """Whether a row belongs to one of the months; NULL is the month of rows without a date."""
    month = F.col(MONTH)
    named = month.isin([m for m in months if m is not None])
    return F.coalesce(named, F.lit(False)) | (month.isNull() & F.lit(None in months))


def replace_months(
    spark: SparkSession, warehouse: str, name: str, content: DataFrame, months: list
) -> None:
    """Make the ``months`` of the table hold exactly ``content``.

    Months with content are overwritten in place (dynamic partition
    overwrite); a month the merge empties is moved aside, like any replaced
    version.
    """
    path = table_path(warehouse, MART_LAYER, name)
    frozen = content.select(*columns(_schema(name))).checkpoint(eager=True)
    frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    present = {r[MONTH] for r in frozen.select(MONTH).distinct().collect()}
    for month in months:
        folder = f"{path}/{_partition_folder(month)}"
        if month not in present and fs.exists(spark, folder):
            aside = f"{warehouse.rstrip('/')}/_replaced/{MART_LAYER}/{name}-{uuid.uuid4().hex[:12]}"
            fs.rename(spark, folder, aside)


def _need_keys(batch: DataFrame, key: str) -> None:
    """Refuse a batch with rows that have no key: merged again, they could not be found and replaced."""
    if not batch.where(F.col(key).isNull()).isEmpty():
        raise ValueError(f"every row of a correction batch needs a {key}")


def _merge_months(
    spark: SparkSession, warehouse: str, name: str, new_rows: DataFrame, key: str
) -> None:
    """Remove the rows whose ``key`` is in ``new_rows`` and add ``new_rows``, month by month.

    The touched months are few (bounded by the calendar), so their list is
    taken to the driver before the table changes. ``new_rows`` are used three times but computed once.
    """
    shared_root(spark)
    target = read_fact(spark, warehouse, name)
    new_rows = with_month(new_rows.select(*columns(MARTS[name]))).checkpoint()
    keys = new_rows.select(key).distinct()
    replaced = semi_join(target, keys)
    touched = replaced.select(MONTH).unionByName(new_rows.select(MONTH)).distinct()
    months = [r[MONTH] for r in touched.collect()]
    if not months:
        return
    kept = semi_join(target.where(in_months(months)), keys, "left_anti")
    replace_months(spark, warehouse, name, kept.unionByName(new_rows), months)


def upsert_runs(
    spark: SparkSession, warehouse: str, batch_runs: DataFrame, machines: DataFrame,
    events: DataFrame, reasons: DataFrame,
) -> DataFrame:
    """Replace the run-fact rows of every run in the batch by the scored batch rows."""
    _need_keys(batch_runs, "run_id")
    scored = M.fct_production(batch_runs, machines, events, reasons)
    _merge_months(spark, warehouse, "fct_production", scored, "run_id")
    return read_fact(spark, warehouse, "fct_production").select(*columns(MARTS["fct_production"]))


def upsert_events(
    spark: SparkSession, warehouse: str, batch_events: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Merge corrected events into the event fact and refresh the touched runs' downtime.

    The run fact is published first, with totals from the events as they will be after
    the merge, and the event fact last. A run stopped in between leaves the old events,
    so the next one finds the same touched runs and completes both.
    """
    _need_keys(batch_events, "event_id")
    shared_root(spark)
    old = read_fact(spark, warehouse, "fct_downtime")
    touched = merge.touched_runs(old, batch_events).checkpoint(eager=True)
    batch = M.fct_downtime(batch_events)
    # Only events of touched runs move on to meet the batch.
    kept = semi_join(semi_join(old.drop(MONTH), touched), batch.select("event_id").distinct(), "left_anti")
    merged = kept.select(*batch.columns).unionByName(batch)
    runs = semi_join(read_fact(spark, warehouse, "fct_production").drop(MONTH), touched)
    refreshed = merge.refresh_run_downtime(runs, merged, reasons)
    _merge_months(spark, warehouse, "fct_production", refreshed, "run_id")
    _merge_months(spark, warehouse, "fct_downtime", batch, "event_id")
    return read_fact(spark, warehouse, "fct_downtime").select(*columns(MARTS["fct_downtime"]))
