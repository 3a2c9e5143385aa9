"""Repair of raw production runs before the marts are built."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDS = ("run_id", "shift_id", "machine_id", "product_id", "operator_id")


def repair_runs(runs: DataFrame) -> DataFrame:
    """Runs with conformed ids, each once, with ``copies`` and ``status``.

    Ids lose outer spaces and have capital letters a to z. Rows that are then equal in
    every column are one row that stands for ``copies`` rows. Different rows with one run id
    are a ``conflict``: the export does not say which is newer. All others are ``clean``. Rows
    without a run id conflict with each other in the same way.
    """
    conform = lambda c: F.translate(F.trim(c), string.ascii_lowercase, string.ascii_uppercase)
    conformed = runs.withColumns({c: conform(F.col(c)) for c in IDS})
    once = conformed.groupBy(*runs.columns).agg(F.count(F.lit(1)).alias("copies"))
    several = once.groupBy("run_id").count().where("count > 1").select(F.col("run_id").alias("_several"))
    named = several.where("_several is not null").withColumn("_conflict", F.lit(True))
    status = lambda conflict: F.when(conflict, "conflict").otherwise("clean").alias("status")
    with_id = once.where("run_id is not null").join(named, F.col("run_id") == F.col("_several"), "left")
    nameless = several.where("_several is null").agg(F.count("*").alias("_nameless"))
    return with_id.select(*once.columns, status(F.col("_conflict"))).unionByName(
        once.where("run_id is null").join(F.broadcast(nameless)).select(*once.columns, status(F.col("_nameless") > 0))
    )
