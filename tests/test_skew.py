"""A key holding a third of the rows: results stay exact when the join is split.

The skewed input is made up for the test from the odd-rows tables: a third of
the runs are moved onto one machine.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from shopfloor.operators import marts as M
from tests.conftest import raw_tables, rows_of, sf_dir

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_machine_join_is_split_and_exact(spark):
    t = raw_tables(spark, sf_dir("odd"))
    hot = F.when(F.abs(F.hash("run_id")) % 3 == 0, F.lit("M0000001")).otherwise(
        F.col("machine_id")
    )
    # The test file is one row group, read by one task; a skewed partition can
    # only be split between map tasks, so spread the runs over several first.
    runs = t["production_runs"].repartition(8).withColumn("machine_id", hot)
    want = sorted(rows_of(M.fct_production(runs, t["machines"], t["downtime_events"],
                                           t["downtime_reasons"])), key=repr)
    with settings(spark, SETTINGS):
        df = M.fct_production(runs, t["machines"], t["downtime_events"], t["downtime_reasons"])
        got = sorted(rows_of(df), key=repr)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
    assert got == want
    plan = buf.getvalue()
    assert "SortMergeJoin(skew=true)" in plan
    assert "AQEShuffleRead skewed" in plan


def test_aggregations_combine_before_the_shuffle(spark):
    """A hot run id or reason is summed map-side first, so no task gets its rows raw."""
    t = raw_tables(spark, sf_dir("odd"))
    df = M.downtime_by_run(t["downtime_events"], t["downtime_reasons"])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    exchange = plan.index("Exchange hashpartitioning(run_id")
    assert "partial_sum" in plan[exchange:]
