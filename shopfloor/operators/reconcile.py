"""Where two sources or a source and its catalogue disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import calendar as cal
from shopfloor.operators.standstills import MICROS_PER_MINUTE

#: Edits up to which an unknown id is taken for a misspelt one.
MOST_EDITS = 2


def _event_id(stop_id: Column) -> Column:
    """The event id of a logged stop: its number with at least 12 digits."""
    digits = stop_id.cast("string")
    return F.concat(F.lit("EVT"), F.repeat(F.lit("0"), F.greatest(12 - F.length(digits), F.lit(0))), digits)


def reconcile_stops(events: DataFrame, log: DataFrame) -> DataFrame:
    """Every stop on which the downtime events and the controllers' log disagree, with its ``issues``.

    The rows of both sources are stacked and grouped by event id, so a stop that one source
    repeats or corrects is still one group. As ids hardly repeat, plain rows are moved and
    gathered only then. Two sources agree on a machine, reason or time when some
    event row and some log row of the stop do; repeated rows change nothing.
    """
    minutes = cal.micros_between(F.col("stopped_at"), F.col("restarted_at"))
    some = lambda c: F.struct(F.col(c).alias("v"))  # so that a set keeps NULL
    sides = (
        events.select("event_id", F.lit(True).alias("event"), some("machine_id").alias("machine"), some("reason_id").alias("reason"), (F.col("duration_min") * MICROS_PER_MINUTE).alias("micros")),
        log.where("stop_id >= 0").select(_event_id(F.col("stop_id")).alias("event_id"), F.lit(False).alias("event"), some("machine_id").alias("machine"), some("reason_id").alias("reason"), minutes.alias("micros")),
    )
    of = lambda c, event: F.collect_set(F.when(F.col("event") == event, F.col(c)))
    stops = sides[0].unionByName(sides[1]).repartition("event_id").groupBy("event_id").agg(
        F.bool_or("event").alias("has_event"), F.bool_or(~F.col("event")).alias("has_log"),
        *(F.arrays_overlap(of(c, True), of(c, False)).alias(f"same_{c}") for c in ("machine", "reason", "micros")),
        F.max(F.when(F.col("event"), F.col("micros"))).alias("event_micros"), F.max(F.when(~F.col("event"), F.col("micros"))).alias("log_micros"),
    )
    both = F.col("has_event") & F.col("has_log")
    issues = {
        "not_logged": ~F.col("has_log"), "no_event": ~F.col("has_event"), "machine": both & ~F.col("same_machine"),
        "reason": both & ~F.col("same_reason"), "minutes": both & ~F.col("same_micros"),
    }
    found = F.filter(F.array(*(F.when(when, name) for name, when in issues.items())), lambda x: x.isNotNull())
    return stops.select(
        "event_id", found.alias("issues"), F.floor(F.col("event_micros") / MICROS_PER_MINUTE).alias("event_minutes"),
        (F.col("log_micros") / MICROS_PER_MINUTE).alias("log_minutes"),
    ).where(F.size("issues") > 0)


def _shortened(value: Column, edits: int) -> Column:
    """The value without up to ``edits`` of its characters, in every way."""
    cut = lambda v: F.transform(F.sequence(F.lit(1), F.length(v)), lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.length(v))))
    forms = F.array(value)
    for _ in range(edits):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(F.filter(forms, lambda v: F.length(v) > 0), cut))))
    return forms


def suggest_ids(values: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each ``value`` of a ``field`` that its catalogue lacks: the catalogue ids fewest edits away.

    Both tables have ``field`` and ``value``; ``values`` may have more columns, which stay. Adds ``suggestion``
    and ``distance``, NULL when no id is within ``MOST_EDITS`` edits. Two values so close
    become equal when each loses up to as many characters, so they meet in an equality join
    on what is left; then their distance is computed. Only unknown values are compared, and with more
    edits only those that found nothing with fewer. What is left of a value takes much more room than
    the value, so the values are dealt out before and the join is never a broadcast.
    """
    known = catalogue.where("value is not null").select("field", "value").distinct()
    unknown = values.where("value is not null").join(known, ["field", "value"], "left_anti").checkpoint()
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids, open_values, found = known.repartition(tasks, "value"), unknown.select("field", "value").distinct().repartition(tasks, "value"), []
    for edits in range(1, MOST_EDITS + 1):
        forms = lambda df, name: df.select("field", F.col("value").alias(name), F.explode(_shortened(F.col("value"), edits)).alias("_form"))
        pairs = forms(open_values, "value").hint("merge").join(forms(ids, "suggestion"), ["field", "_form"]).select("field", "value", "suggestion").distinct()
        near = pairs.where(F.levenshtein("value", "suggestion") == edits).withColumn("distance", F.lit(edits).cast("long")).checkpoint()
        open_values = open_values.join(near, ["field", "value"], "left_anti")
        found.append(near)
    return unknown.join(reduce(DataFrame.unionByName, found), ["field", "value"], "left")


def id_values(tables: dict[str, DataFrame], columns: dict[tuple[str, str], str]) -> tuple[DataFrame, DataFrame]:
    """Distinct ids in fact columns with their rows, and the ids of the catalogue that each column refers to.

    ``columns`` maps (table, column) to the catalogue. ``field`` is the pair of names.
    """
    name = lambda table, column: F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name")).alias("field")
    facts = [
        tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("fact_rows")).select(name(table, column), "value", "fact_rows")
        for table, column in columns
    ]
    known = [tables[other].select(name(table, column), F.col(column).alias("value")) for (table, column), other in columns.items()]
    return reduce(DataFrame.unionByName, facts), reduce(DataFrame.unionByName, known)
