"""Parquet tables in layers (``raw``, ``marts``, ...) under a warehouse folder.

A table is the folder ``<warehouse>/<layer>/<name>``. Writing replaces it
whole: the new data is written beside it and renamed into place once Spark
has committed it, so a reader sees the old table or the new one, never a
half-written one, and writing twice equals writing once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import fs


def table_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def write_table(
    df: DataFrame, warehouse: str, layer: str, name: str, partition_by=()
) -> str:
    """Replace table ``layer.name``; the layer is created when missing."""
    spark = df.sparkSession
    target = table_path(warehouse, layer, name)
    token = uuid.uuid4().hex[:12]
    staged = f"{warehouse.rstrip('/')}/_staging/{layer}/{name}-{token}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    fs.mkdirs(spark, f"{warehouse.rstrip('/')}/{layer}")
    fs.replace(spark, staged, target, f"{warehouse.rstrip('/')}/_replaced/{layer}/{name}-{token}")
    return target


def read_table(spark: SparkSession, warehouse: str, layer: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(warehouse, layer, name))


def publish_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each frame as a temporary view ``prefix + name``; no data is stored."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (one job, one branch per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
