"""Publish a warehouse folder in the session's catalog, so that SQL finds its tables by name.

The schemas ``raw`` and ``marts`` hold the written tables, where they lie; ``staging``
holds views over the raw tables. With a shared metastore, every session sees them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import marts as M
from shopfloor.plans.refresh import MART_LAYER, RAW_LAYER
from shopfloor.schemas import MART_TABLES, RAW, RAW_TABLES
from shopfloor.sources.tables import table_path, write_table

STAGING_SCHEMA = "staging"


def register_table(spark: SparkSession, warehouse: str, layer: str, name: str) -> None:
    """Make the written table ``layer.name`` known to SQL under that name.

    An earlier registration is replaced; its files stay. A table whose files the catalog
    itself manages is not ours and is left alone with an error.
    """
    full = f"{layer}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType == "MANAGED":
            raise ValueError(f"{full} exists and is managed by the catalog")
        spark.sql(f"DROP TABLE {full}")
    path = table_path(warehouse, layer, name).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")


def publish_staging_view(spark: SparkSession, name: str) -> None:
    """``staging.stg_<name>``: the declared columns of the raw table as it is now, dates as dates."""
    kinds = {f.name: f.dataType.simpleString() for f in RAW[name]}
    fields = ", ".join(f"CAST({c} AS {k}) AS {c}" if k == "date" else c for c, k in kinds.items())
    spark.sql(f"CREATE OR REPLACE VIEW {STAGING_SCHEMA}.stg_{name} AS SELECT {fields} FROM {RAW_LAYER}.{name}")


def publish_warehouse(spark: SparkSession, warehouse: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Write the raw tables and marts to ``warehouse`` and publish them with the staging views.

    A second run replaces every object. Returns one row per object, read by its name: schema,
    name, kind, columns and row count.
    """
    for schema in (RAW_LAYER, STAGING_SCHEMA, MART_LAYER):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in RAW_TABLES:
        write_table(raw[name], warehouse, RAW_LAYER, name)
        register_table(spark, warehouse, RAW_LAYER, name)
        publish_staging_view(spark, name)
    staged = {n: spark.table(f"{STAGING_SCHEMA}.stg_{n}") for n in RAW_TABLES}
    for name, df in M.build_marts(staged).items():
        write_table(df, warehouse, MART_LAYER, name)
        register_table(spark, warehouse, MART_LAYER, name)
    objects = [(RAW_LAYER, n, "table") for n in RAW_TABLES]
    objects += [(STAGING_SCHEMA, f"stg_{n}", "view") for n in RAW_TABLES]
    objects += [(MART_LAYER, n, "table") for n in MART_TABLES]
    return reduce(DataFrame.unionByName, (_describe(spark, *o) for o in objects))


def _describe(spark: SparkSession, schema: str, name: str, kind: str) -> DataFrame:
    df = spark.table(f"{schema}.{name}")
    about = {"schema_name": schema, "table_name": name, "kind": kind, "columns": ",".join(df.columns)}
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(*(F.lit(v).alias(c) for c, v in about.items()), "row_count")
