"""Approximate statistics with bounded error, computed in one aggregation.

``percentile_approx`` keeps a mergeable quantile sketch per group (rank
error at most n / accuracy) and ``approx_count_distinct`` a HyperLogLog++
sketch; both combine map-side, so a hot group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch: 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duration_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of stop duration per reason id."""
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return (
        events.groupBy("reason_id")
        .agg(F.count("duration_min").alias("durations"), q.alias("_q"))
        .select(
            "reason_id",
            "durations",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
        )
    )


def distinct_runs_per_reason(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact events and approximate distinct run ids hit, per reason id."""
    return events.groupBy("reason_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("run_id", rsd).cast("long").alias("runs_hit"),
    )


def median_oee_by(facts: DataFrame, key: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median run OEE per group, with the count of scored runs."""
    return facts.groupBy(key).agg(
        F.count("oee").alias("scored_runs"),
        F.percentile_approx("oee", 0.5, accuracy).alias("median_oee"),
    )
