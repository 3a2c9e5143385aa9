"""What a batch of corrected events changes in the run fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import marts as M
from shopfloor.operators.differences import semi_join


def touched_runs(old_events: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Run ids whose downtime totals a batch of events can change.

    Those of the batch rows and of the target rows that the batch replaces.
    """
    ids = batch_events.select("event_id").distinct()
    replaced = semi_join(old_events, ids).select("run_id")
    return (
        replaced.unionByName(batch_events.select("run_id"))
        .where(F.col("run_id").isNotNull())
        .distinct()
    )


def refresh_run_downtime(runs: DataFrame, events: DataFrame, reasons: DataFrame) -> DataFrame:
    """``runs``, rows of the run fact, with their downtime totals recomputed.

    ``events`` has every event of these runs; events of others change nothing.
    """
    totals = M.downtime_by_run(events, reasons)
    dt = ("downtime_min", "planned_downtime_min", "unplanned_downtime_min")
    updated = runs.drop(*dt).join(totals, "run_id", "left")
    for c in dt:
        updated = updated.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return updated.select(*runs.columns)
