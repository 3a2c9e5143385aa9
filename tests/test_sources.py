"""CSV in and out, atomic table writes, views and the refresh job.

Text rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from shopfloor.schemas import MARTS
from shopfloor.sources import tables as TB
from tests.conftest import raw_tables, rows_of, sf_dir


def _scratch():
    return tempfile.mkdtemp(prefix="shopfloor-test-")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_write_table_twice_equals_once(spark):
    wh = _scratch()
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    TB.write_table(df, wh, "raw", "t")
    TB.write_table(df, wh, "raw", "t")
    back = TB.read_table(spark, wh, "raw", "t")
    assert back.schema == df.schema
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(df), key=repr)


def test_write_table_reads_and_replaces_itself(spark):
    wh = _scratch()
    TB.write_table(spark.range(5), wh, "raw", "t")
    cur = TB.read_table(spark, wh, "raw", "t")
    TB.write_table(cur.where("id > 2"), wh, "raw", "t")
    assert sorted(r.id for r in TB.read_table(spark, wh, "raw", "t").collect()) == [3, 4]


def test_partitioned_fact_reads_one_month(spark):
    from pyspark.sql import functions as F

    from shopfloor import queries as Q

    folder = sf_dir("sf0.001")
    counts = {(r.table_name, r.year_month): r.row_count
              for r in Q.write_partitioned_facts(spark, folder).collect()}
    fact = Q.fct_production(spark, folder)
    month = F.date_format("production_date", "yyyy-MM")
    for (table, ym), n in counts.items():
        if table == "fct_production" and ym is not None:
            assert n == fact.where(month == ym).count()
    assert sum(n for (t, _), n in counts.items() if t == "fct_production") == fact.count()


def test_month_filter_prunes_partitions(spark):
    import contextlib
    import io

    from pyspark.sql import functions as F

    from shopfloor.plans import upserts

    wh = _scratch()
    fact = raw_tables(spark, sf_dir("sf0.001"))["downtime_events"]
    upserts.write_fact(fact, wh, "fct_downtime")
    one = upserts.read_fact(spark, wh, "fct_downtime").where(F.col("year_month") == "2025-06")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year_month" in buf.getvalue()
    want = fact.where(F.date_format("production_date", "yyyy-MM") == "2025-06")
    assert sorted(rows_of(one.drop("year_month")), key=repr) == sorted(
        rows_of(want.select(*MARTS["fct_downtime"].fieldNames())), key=repr
    )


def test_raw_table_missing_a_column_fails(spark):
    from shopfloor.sources.raw import read_raw

    d = _scratch()
    spark.createDataFrame([("T1", "Primeiro", 6)], "shift_id string, shift_name string, "
                          "start_hour bigint").write.parquet(f"{d}/shifts.parquet")
    with pytest.raises(ValueError):
        read_raw(spark, d, "shifts")
