"""History of the machine catalogue, and OEE with the cycle time valid on the production date.

The catalogue comes as full exports. A version is what one export says about a machine
id, all its rows together, and is valid from ``valid_from`` until the day before ``valid_to``;
NULL means since ever and until further notice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import marts as M
from shopfloor.operators.differences import differing_groups, semi_join
from shopfloor.schemas import MARTS, RAW, columns

VALIDITY = ("valid_from", "valid_to")


def first_versions(export: DataFrame) -> DataFrame:
    """The history after its first export, which holds for all earlier days too."""
    never = F.lit(None).cast("date")
    return export.select(*columns(RAW["machines"]), *(never.alias(c) for c in VALIDITY))


def add_export(history: DataFrame, export: DataFrame, since: date) -> DataFrame:
    """The history with an export that is valid from the day ``since``.

    Machines whose rows are the same as before keep their version. Others, also those that
    are new or gone, end their version the day before. Adding an export again
    changes nothing. Exports are added in the order of their dates.
    """
    catalogue = columns(RAW["machines"])
    current = history.where("valid_to is null")
    changed = differing_groups(current.select(*catalogue), export.select(*catalogue), "machine_id").withColumn("_changed", F.lit(True))
    marked = history.join(
        changed.withColumnRenamed("machine_id", "_key"), F.col("machine_id").eqNullSafe(F.col("_key")), "left"
    )
    ends = F.when(F.col("_changed") & F.col("valid_to").isNull(), F.lit(since)).otherwise(F.col("valid_to"))
    kept = marked.select(*catalogue, "valid_from", ends.alias("valid_to"))
    kept = kept.where(F.col("valid_to").isNull() | ~F.col("valid_from").eqNullSafe(F.col("valid_to")))  # replaced on its first day
    added = semi_join(export.select(*catalogue), changed.select("machine_id")).select(
        *catalogue, F.lit(since).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return kept.unionByName(added)


def fct_production_by_date(runs: DataFrame, history: DataFrame, events: DataFrame, reasons: DataFrame) -> DataFrame:
    """The run fact, with each run scored by the machine rows valid on its production date.

    Runs without a date meet the present rows. As in ``marts.fct_production``, a machine id
    with several rows repeats the run, and an unknown one leaves its cycle time NULL.
    """
    day = F.coalesce("production_date", F.lit(date.max))
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    scores = M.with_ratios(M.with_cycle_time(runs, history, VALIDITY, valid))
    return M.add_downtime(scores, events, reasons).select(*columns(MARTS["fct_production"]))
