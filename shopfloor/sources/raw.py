"""Read the raw MES tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schemas import RAW, RAW_TABLES, STOP_LOG, columns
from shopfloor.sources import fs

SCHEMAS = RAW | {"stop_log": STOP_LOG}

# Table versions whose columns were already checked in this process:
# (path, modification time).
_CHECKED: set[tuple[str, int]] = set()


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the files at ``path`` lack a declared column of table ``name``.

    The files' own schema is read once per table version (path and
    modification time); later reads of the same version skip the check.
    """
    key = (path, fs.status(spark, path)[1])
    if key in _CHECKED:
        return
    found = set(spark.read.parquet(path).columns)
    missing = [c for c in columns(SCHEMAS[name]) if c not in found]
    if missing:
        raise ValueError(f"{path}: columns missing: {missing}")
    _CHECKED.add(key)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``{folder}/{name}.parquet``, with its declared schema.

    The declared schema saves schema inference on every read; a table whose
    files lack a declared column is an error, not a column of NULLs.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    check_columns(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_all_raw(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_raw(spark, folder, n) for n in names}
