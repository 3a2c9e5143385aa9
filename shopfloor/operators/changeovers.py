"""Planned stop time after a machine changes from one product to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def steps(runs: DataFrame, shifts: DataFrame) -> DataFrame:
    """``run_id``, ``machine_id``, ``from_product`` and ``to_product`` of every run that follows another on its machine.

    Runs follow one another by date, start hour of the shift, run id and product. They are sorted by
    machine and day; the first run of a day finds its predecessor in one row per earlier
    day, so a machine with very many runs is spread over the tasks.
    """
    hours = shifts.where("shift_id is not null").groupBy("shift_id").agg(F.min("start_hour").alias("_hour"))
    known = runs.where("machine_id is not null and production_date is not null and product_id is not null")
    once = known.select("run_id", "machine_id", "production_date", "shift_id", "product_id").distinct().join(hours, "shift_id")
    order = ["_hour", "run_id", "product_id", "shift_id"]
    in_day = Window.partitionBy("machine_id", "production_date").orderBy(*order)
    last = once.groupBy("machine_id", "production_date").agg(F.max_by("product_id", F.struct(*order)).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy("machine_id").orderBy("production_date"))
    days = last.select("machine_id", "production_date", earlier.alias("_before"))
    return (
        once.withColumn("_previous", F.lag("product_id").over(in_day))
        .join(days, ["machine_id", "production_date"])
        .select("run_id", "machine_id", F.coalesce("_previous", "_before").alias("from_product"), F.col("product_id").alias("to_product"))
        .where("from_product is not null")
    )


def changeover_downtime(runs: DataFrame, shifts: DataFrame, downtime: DataFrame) -> DataFrame:
    """Mean planned stop minutes of the runs that follow a change from one product to another.

    ``downtime`` has the minutes per run id. ``repeat_min`` is the mean after a run of the same
    product, to compare with.
    """
    minutes = downtime.where("run_id is not null").select("run_id", "planned_downtime_min")
    pairs = (
        steps(runs, shifts).join(minutes, "run_id", "left")
        .groupBy("from_product", "to_product", "machine_id")
        .agg(F.count("*").alias("_steps"), F.sum(F.coalesce("planned_downtime_min", F.lit(0))).alias("_minutes"))
        .groupBy("from_product", "to_product")
        .agg(F.sum("_steps").alias("steps"), F.count("machine_id").alias("machines"), (F.sum("_minutes") / F.sum("_steps")).alias("planned_min"))
    )
    same = pairs.where("from_product = to_product").select("to_product", F.col("planned_min").alias("repeat_min"))
    return pairs.join(same, "to_product", "left").select("from_product", "to_product", "steps", "machines", "planned_min", "repeat_min")
