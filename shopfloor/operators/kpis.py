"""OEE roll-ups: plant headline figures and breakdowns by any attribute.

Two methods:

* ``mean`` (the dashboard's): the exact mean of each run-level ratio over the
  runs that have it, averaged independently, so OEE need not equal A*P*Q.
* ``weighted``: time and ideal-output weighted, over runs with a positive
  cycle time c: A = sum(run)/sum(planned), P = sum(total*c)/(60*sum(run)),
  Q = sum(good*c)/sum(total*c), OEE = sum(good*c)/(60*sum(planned)); no cap,
  so A*P*Q = OEE before rounding.

Both are sums of additive partials, so every grouping is one hash
aggregation with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.functions import ratios as R
from shopfloor.schemas import OEE_TARGET


def _keys(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


METHODS = ("mean", "weighted")
# Control limits of an individuals chart, in mean ranges from the centre.
CONTROL_WIDTH = 2.66
# A day this little outside its limits is still within them.
ROUNDING_ERROR = 1e-9


def oee_by(facts: DataFrame, keys=(), method: str = "mean") -> DataFrame:
    """Runs and the OEE figures per group of ``keys`` (NULLs form groups).

    ``method`` is ``mean`` (the mean of each run-level ratio) or ``weighted``
    (see :func:`oee_weighted_by`). With no keys this is one row, also on
    empty input.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    if method == "weighted":
        return oee_weighted_by(facts, keys)
    aggs = [F.count(F.lit(1)).alias("runs"), *R.mean_ratios()]
    if keys:
        return facts.groupBy(*_keys(keys)).agg(*aggs)
    return facts.agg(*aggs)


def plant_kpis(facts: DataFrame, method: str = "mean") -> DataFrame:
    """The dashboard's headline figures: one row over all runs."""
    return oee_by(facts, method=method)


def weighted_ratios() -> list[Column]:
    c = F.col("ideal_cycle_time_sec")
    run, planned = F.sum("run_time_min"), F.sum("planned_time_min")
    total_c, good_c = F.sum(F.col("total_count") * c), F.sum(F.col("good_count") * c)
    return [
        F.count(F.lit(1)).alias("runs"),
        R.r4(R.ratio(run, planned)).alias("availability"),
        R.r4(R.ratio(total_c, run * F.lit(60))).alias("performance"),
        R.r4(R.ratio(good_c, total_c)).alias("quality"),
        R.r4(R.ratio(good_c, planned * F.lit(60))).alias("oee"),
    ]


def oee_weighted_by(facts: DataFrame, keys=()) -> DataFrame:
    """Weighted roll-up per group; only runs with a cycle time above 0 count."""
    used = facts.where(F.col("ideal_cycle_time_sec") > 0)
    if keys:
        return used.groupBy(*_keys(keys)).agg(*weighted_ratios())
    return used.agg(*weighted_ratios())


def plant_kpis_weighted(facts: DataFrame) -> DataFrame:
    return oee_weighted_by(facts)


def oee_by_machine(facts: DataFrame, target: float = OEE_TARGET) -> DataFrame:
    """Per machine, with the gap to the target and whether OEE reaches it."""
    return oee_by(facts, ["machine_id"]).withColumns(
        {
            "gap_to_target": R.r4(F.col("oee") - F.lit(float(target))),
            "meets_target": F.col("oee") >= F.lit(float(target)),
        }
    )


def oee_by_shift(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift of the run, with the shift's name."""
    names = (
        shifts.where(F.col("shift_id").isNotNull()).select(
            F.col("shift_id").alias("_s_id"), "shift_name"
        )
    )
    by = oee_by(facts, ["shift_id"])
    return by.join(names, by["shift_id"] == names["_s_id"], "left").select(
        "shift_id", "shift_name", "runs", *R.RATIOS
    )


def oee_weekend_split(facts: DataFrame) -> DataFrame:
    return oee_by(facts, [cal.is_weekend(F.col("production_date")).alias("is_weekend")])


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Pieces produced (total and good) and mean OEE per month."""
    return facts.groupBy(cal.year_month(F.col("production_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_count").alias("pieces"),
        F.sum("good_count").alias("good_pieces"),
        *R.mean_ratios(["oee"]),
    )


def oee_by_machine_month(facts: DataFrame) -> DataFrame:
    return oee_by(
        facts, ["machine_id", cal.year_month(F.col("production_date")).alias("year_month")]
    )


def daily_plant_oee(facts: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("runs"), F.sum("total_count").alias("pieces"), *R.mean_ratios()]
    return facts.groupBy("production_date").agg(*aggs)


def oee_rollup(fine: DataFrame, outer: str, inner: str, names=("line", "machine")) -> DataFrame:
    """Per (outer, inner), subtotal per outer and a grand total, in one frame.

    ``fine`` holds additive partials (``runs``, ``_s_*``, ``_n_*``) at or below
    the (outer, inner) level, as :func:`shopfloor.operators.bi.wide_partials`
    gives; subtotals and the total re-aggregate that small result, and the
    three branches share one reused shuffle. ``level`` tells a subtotal apart
    from a NULL value; the total row exists on empty input too.
    """
    merged = [F.sum("runs").alias("runs"), *R.merge_partials()]
    finish = [F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"), *R.finish_means()]
    lvl_outer, lvl_inner = names
    by_pair = fine.groupBy(outer, inner).agg(*merged)
    parts = [
        by_pair.select(F.lit(lvl_inner).alias("level"), outer, inner, *finish),
        by_pair.groupBy(outer).agg(*merged).select(
            F.lit(lvl_outer).alias("level"), outer, F.lit(None).cast("string").alias(inner), *finish
        ),
        by_pair.agg(*merged).select(
            F.lit("plant").alias("level"),
            F.lit(None).cast("string").alias(outer),
            F.lit(None).cast("string").alias(inner),
            *finish,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_partials(facts: DataFrame, keys) -> DataFrame:
    """Additive mean partials of run-fact rows per group ``keys``."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"), *R.mean_partials())


def bottlenecks(facts: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` machines with the lowest OEE and their gaps to the plant.

    NULL OEE sorts last, ties by machine id. The top-k is a distributed
    take-ordered; the plant row is one row joined to the k winners.
    """
    fine = run_partials(facts, ["machine_id"])
    by_machine = fine.where("machine_id is not null").select("machine_id", "runs", *R.finish_means())
    plant = fine.agg(*R.merge_partials()).select(F.lit(1).alias("_one"), *R.finish_means()).select(
        "_one", *[F.col(c).alias(f"_plant_{c}") for c in R.RATIOS]
    )
    worst = (
        by_machine.orderBy(F.col("oee").asc_nulls_last(), F.col("machine_id").asc())
        .limit(k)
        .withColumn("_one", F.lit(1))
    )
    order = Window.partitionBy("_one").orderBy(
        F.col("oee").asc_nulls_last(), F.col("machine_id").asc()
    )
    ranked = worst.join(F.broadcast(plant), "_one").withColumn(
        "rank", F.row_number().over(order).cast("long")
    )
    gaps = [R.r4(F.col(c) - F.col(f"_plant_{c}")).alias(f"gap_{c}") for c in R.RATIOS]
    return ranked.select("rank", "machine_id", "runs", *R.RATIOS, *gaps)


def oee_losses_by(facts: DataFrame, keys=("machine_id",)) -> DataFrame:
    """The OEE loss tree: where each group's planned minutes went.

    Over runs with a positive cycle time c and no missing measure: availability loss =
    planned - run minutes; performance loss = run minutes - ideal minutes of the pieces
    made (total*c/60); quality loss = ideal minutes of the scrapped pieces
    ((total - good)*c/60); productive = good*c/60. The four add up to the planned
    minutes, and productive / planned is the weighted OEE. Give each run once.
    """
    c = F.col("ideal_cycle_time_sec")
    measures = ("planned_time_min", "run_time_min", "total_count", "good_count")
    used = facts.where(c > 0).dropna(subset=measures)
    sums = used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("planned_time_min").alias("planned_min"),
        F.sum("run_time_min").alias("_run"),
        F.sum(F.col("total_count") * c).alias("_total"),
        F.sum(F.col("good_count") * c).alias("_good"),
    )
    minutes = lambda seconds: seconds / F.lit(60.0)
    return sums.select(
        *keys, "runs", "planned_min",
        (F.col("planned_min") - F.col("_run")).cast("double").alias("availability_loss_min"),
        R.r4(minutes(F.col("_run") * 60 - F.col("_total"))).alias("performance_loss_min"),
        R.r4(minutes(F.col("_total") - F.col("_good"))).alias("quality_loss_min"),
        R.r4(minutes(F.col("_good"))).alias("productive_min"),
        R.r4(R.ratio(F.col("_good"), F.col("planned_min") * 60)).alias("oee"),
    )


def oee_subtotals(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Mean and weighted OEE for every combination of ``dims``, every subtotal and the plant.

    ``level`` names the attributes that a row is grouped by, joined by ``+``, or
    ``plant``; it tells a total from a missing value. Runs are summed up once per
    combination, and all totals follow from these sums. The plant row exists on empty
    input too.
    """
    c = F.col("ideal_cycle_time_sec")
    timed = lambda x: F.sum(F.when(c > 0, x))
    sums = {
        "_run": timed(F.col("run_time_min")), "_planned": timed(F.col("planned_time_min")),
        "_total": timed(F.col("total_count") * c), "_good": timed(F.col("good_count") * c),
    }
    fine = facts.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("runs"), *R.mean_partials(), *(x.alias(n) for n, x in sums.items())
    )
    merged = [F.sum("runs").alias("runs"), *R.merge_partials(), *(F.sum(n).alias(n) for n in sums)]
    level = F.concat_ws("+", *(F.when(F.grouping(d) == 0, d) for d in dims)).alias("level")
    groups = fine.cube(*dims).agg(level, *merged).where("level <> ''")
    total = fine.agg(*merged).select(F.lit("plant").alias("level"), "*")
    rows = groups.unionByName(total, allowMissingColumns=True)
    run, planned, pieces, good = (F.col(n) for n in sums)
    return rows.select(
        "level", *dims, F.coalesce("runs", F.lit(0)).alias("runs"), *R.finish_means(),
        R.r4(R.ratio(run, planned)).alias("weighted_availability"),
        R.r4(R.ratio(pieces, run * 60)).alias("weighted_performance"),
        R.r4(R.ratio(good, pieces)).alias("weighted_quality"),
        R.r4(R.ratio(good, planned * 60)).alias("weighted_oee"),
    )


def availability_trend(runs: DataFrame) -> DataFrame:
    """Availability per machine and week (from Monday), and its change from the calendar week before.

    Minutes are summed over runs that have both planned and run time. NULL machines
    and dates form groups of their own; ``change`` is NULL without a week just before.
    """
    both = F.col("run_time_min").isNotNull() & F.col("planned_time_min").isNotNull()
    minutes = lambda name: F.coalesce(F.sum(F.when(both, F.col(name))), F.lit(0))
    weeks = runs.groupBy(
        "machine_id", cal.week_start(F.col("production_date")).alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        minutes("run_time_min").alias("run_minutes"), minutes("planned_time_min").alias("planned_minutes"),
    ).withColumn("availability", R.availability(F.col("run_minutes"), F.col("planned_minutes")))
    order = Window.partitionBy("machine_id").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    change = F.when(follows, R.r4(F.col("availability") - F.lag("availability").over(order)))
    return weeks.withColumn("change", change)


def daily_oee(facts: DataFrame) -> DataFrame:
    """Mean OEE per machine and day, where both and the OEE are known."""
    daily = oee_by(facts.where("machine_id is not null and production_date is not null"), ["machine_id", "production_date"])
    return daily.where("oee is not null").select("machine_id", "production_date", "oee")


def oee_control_chart(facts: DataFrame) -> DataFrame:
    """Individuals chart of each machine's daily OEE, with control limits and signals.

    The limits lie 2.66 mean ranges from the machine's mean, a range being the
    difference between a day and the machine's day before it that has an OEE. A machine with
    a single day has no limits and no signal.
    """
    daily = daily_oee(facts)
    machine = Window.partitionBy("machine_id")
    moved = F.abs(F.col("oee") - F.lag("oee").over(machine.orderBy("production_date")))
    width = F.avg("_range").over(machine) * CONTROL_WIDTH
    chart = daily.withColumn("_range", moved).select(
        "machine_id", "production_date", "oee", F.avg("oee").over(machine).alias("center"), width.alias("_width")
    ).select(
        "machine_id", "production_date", "oee", "center",
        (F.col("center") - F.col("_width")).alias("lower_limit"), (F.col("center") + F.col("_width")).alias("upper_limit"),
    )
    signal = (
        F.when(F.col("lower_limit").isNull(), None)
        .when(F.col("oee") < F.col("lower_limit") - ROUNDING_ERROR, "low")
        .when(F.col("oee") > F.col("upper_limit") + ROUNDING_ERROR, "high")
        .otherwise("none")
    )
    return chart.withColumn("signal", signal)


def oee_distribution(facts: DataFrame, keys=(), band: float = 0.1) -> DataFrame:
    """Runs per OEE band (lower bound ``oee_band``) within each group of ``keys``.

    Bands are cut on whole ten-thousandths, so a run at exactly 0.7 falls in
    the 0.7 band; NULL OEE forms a NULL band; OEE above 1 gets bands above 1.
    """
    width = int(round(band * 10000))
    lower = (F.floor(R.units(F.col("oee")) / F.lit(width)) * F.lit(width)).cast("long")
    return facts.groupBy(*keys, (lower.cast("double") / F.lit(10000.0)).alias("oee_band")).agg(
        F.count(F.lit(1)).alias("runs")
    )
