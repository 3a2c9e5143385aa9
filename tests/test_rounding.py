"""The exact half-away-from-zero rounding equals Spark's decimal ``round``."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.functions.ratios import r4, round_half_away
from shopfloor.operators.marts import with_ratios

EDGES = [0.0, -0.0, 0.5, 1.5, 2.5, -0.5, -2.5, 0.49999999999999994, 712.4999999999999,
         0.07125 * 10000, 4503599627370495.5, 1e15 + 0.5, -7.5, 3.0000000000000004]


def _expected(y: float) -> float:
    return float(Decimal(y).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1,
                max_size=50))
def test_matches_spark_round(spark, values):
    values = values + EDGES
    df = spark.createDataFrame([(v,) for v in values], "y double")
    rows = df.select("y", round_half_away(F.col("y")).alias("a"),
                     F.round(F.col("y"), 0).alias("b")).collect()
    for r in rows:
        assert r.a == r.b == _expected(r.y), r


def test_r4_examples(spark):
    df = spark.createDataFrame([(57 / 800,), (0.95 * 0.8333,), (None,)], "x double")
    assert [r[0] for r in df.select(r4(F.col("x"))).collect()] == [0.0712, 0.7916, None]


def test_filters_on_oee_stay_in_generated_code(spark):
    runs = spark.range(3).select(*[F.col("id").alias(c) for c in ("run_time_min", "planned_time_min", "total_count", "good_count", "ideal_cycle_time_sec")])
    scored = with_ratios(runs).where("oee is null or oee > 1 or oee < 0")
    query = scored._jdf.queryExecution()
    code = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package$").__getattr__("MODULE$").codegenStringSeq(query.executedPlan())
    largest = max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size()))
    assert 0 < largest < 65536
    assert scored.count() == 1
