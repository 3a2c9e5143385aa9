"""Staging: fix the column set and order of each raw table; keep every row.

A missing column raises an analysis error; extra columns are dropped. The
only casts are the two production dates, which must be dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.calendar import as_date
from shopfloor.schemas import RAW, columns


def _date(df: DataFrame, c: str):
    if isinstance(df.schema[c].dataType, T.StringType):
        return as_date(F.col(c)).alias(c)
    return F.col(c).cast("date").alias(c)


def _stage(df: DataFrame, name: str, dates=()) -> DataFrame:
    return df.select(*[_date(df, c) if c in dates else F.col(c) for c in columns(RAW[name])])


def stg_machines(df: DataFrame) -> DataFrame:
    return _stage(df, "machines")


def stg_products(df: DataFrame) -> DataFrame:
    return _stage(df, "products")


def stg_operators(df: DataFrame) -> DataFrame:
    return _stage(df, "operators")


def stg_shifts(df: DataFrame) -> DataFrame:
    return _stage(df, "shifts")


def stg_downtime_reasons(df: DataFrame) -> DataFrame:
    return _stage(df, "downtime_reasons")


def stg_production_runs(df: DataFrame) -> DataFrame:
    return _stage(df, "production_runs", dates=("production_date",))


def stg_downtime_events(df: DataFrame) -> DataFrame:
    return _stage(df, "downtime_events", dates=("production_date",))


STAGING = {
    "machines": stg_machines,
    "products": stg_products,
    "operators": stg_operators,
    "shifts": stg_shifts,
    "downtime_reasons": stg_downtime_reasons,
    "production_runs": stg_production_runs,
    "downtime_events": stg_downtime_events,
}


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven staging frames, keyed by raw table name."""
    return {name: STAGING[name](raw[name]) for name in STAGING}
