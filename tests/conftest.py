"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB
runner for the SQL that states what each query returns."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from shopfloor.schemas import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopfloor-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("shopfloor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql_cols, sql_rows):
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = Counter(rows_of(spark_df))
    want = Counter(tuple(_norm(v) for v in r) for r in sql_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:5]}; "
        f"extra {sum(extra.values())}: {list(extra)[:5]}"
    )


def raw_tables(spark, folder):
    from shopfloor.sources.raw import read_all_raw

    return read_all_raw(spark, folder, RAW_TABLES)
