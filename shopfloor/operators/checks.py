"""Data-quality checks. Each returns its violations; an empty result passes.

The declared suite (uniqueness, presence, accepted values and relationships
on the eight marts) is summarised by :func:`quality_report`; the other checks
report rules that the source system promises but never enforces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.schemas import ACCEPTED_CATEGORIES, MART_KEYS


# --- generic checks -------------------------------------------------------

def check_unique(df: DataFrame, cols) -> DataFrame:
    """One row per duplicated non-NULL value of ``cols``, with its row count."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count. NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``pk`` of ``parent`` (exact)."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    c = child.where(F.col(fk).isNotNull())
    return c.join(keys, c[fk] == keys["_pk"], "left_anti")


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``col`` lies outside [lo, hi]; NULL passes."""
    return df.where(~F.col(col).between(lo, hi))


# --- the declared suite on the marts ---------------------------------------

def check_unique_keys(marts: dict[str, DataFrame], keys=None) -> DataFrame:
    """Key values that occur on more than one row of a mart (NULL keys ignored)."""
    keys = keys or MART_KEYS
    parts = []
    for model, col in keys.items():
        dup = check_unique(marts[model].select(col), [col])
        parts.append(
            dup.select(
                F.lit(model).alias("model"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("key_value"),
                F.col("occurrences").cast("long").alias("occurrences"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RELATIONSHIPS = (
    ("fct_production", "machine_id", "dim_machines", "machine_id"),
    ("fct_production", "product_id", "dim_products", "product_id"),
    ("fct_production", "operator_id", "dim_operators", "operator_id"),
    ("fct_downtime", "machine_id", "dim_machines", "machine_id"),
    ("fct_downtime", "reason_id", "dim_downtime_reasons", "reason_id"),
)
NOT_NULL_EXTRA = (("fct_production", "machine_id"), ("fct_production", "oee"))
ACCEPTED = (("dim_downtime_reasons", "reason_category", ACCEPTED_CATEGORIES),)


def _row(model, column, check, failures):
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("failures").cast("long").alias("failures"),
    )


def _key_tests(model: str, df: DataFrame, key: str, also_not_null) -> DataFrame:
    """unique and not_null on ``key`` plus not_null on ``also_not_null``, in one aggregation.

    Rows are grouped by the key once: the NULL group's size is the key's
    not_null failures, the other groups with more than one row are its unique
    failures, and per-group NULL counts of the other columns add up to theirs.
    """
    groups = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in also_not_null],
    )
    is_null = F.col(key).isNull()
    totals = groups.agg(
        F.count_if(~is_null & (F.col("_rows") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(is_null, F.col("_rows"))), F.lit(0)).alias("not_null"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in also_not_null],
    )
    tests = [
        (key, "unique", F.col("unique")),
        (key, "not_null", F.col("not_null")),
        *[(c, "not_null", F.col(f"_null_{c}")) for c in also_not_null],
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                value.cast("long").alias("failures"),
            )
            for col, check, value in tests
        ]
    )
    return totals.select(F.lit(model).alias("model"), F.explode(rows).alias("t")).select(
        "model", "t.column_name", "t.check_name", "t.failures"
    )


def quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """The 24 declared tests on the marts, one row each, with a failure count.

    unique: distinct non-NULL values on more than one row; not_null: NULL
    rows; accepted_values: distinct non-NULL values outside the list;
    relationships: child rows whose non-NULL key has no parent. The key
    tests of one mart share a single aggregation, and relationships look up every key once.
    """
    extra = {}
    for model, col in NOT_NULL_EXTRA:
        extra.setdefault(model, []).append(col)
    rows = []
    for model, key in MART_KEYS.items():
        cols = [key, *extra.get(model, [])]
        rows.append(_key_tests(model, marts[model].select(*cols), key, extra.get(model, [])))
    for model, col, values in ACCEPTED:
        bad = check_accepted_values(marts[model], col, values).agg(
            F.count(F.lit(1)).alias("failures")
        )
        rows.append(_row(model, col, "accepted_values", bad))
    for child, fk, parent, pk in RELATIONSHIPS:
        keys = marts[child].groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = check_relationship(keys, fk, marts[parent], pk).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures")
        )
        rows.append(_row(child, fk, "relationships", orphans))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)


# --- rules the source system promises ----------------------------------------

def check_not_null_oee(facts: DataFrame) -> DataFrame:
    return check_not_null(facts, "oee").select(
        "run_id", "machine_id", "planned_time_min", "run_time_min", "total_count",
        "good_count", "availability", "performance", "quality",
    )


def check_oee_range(facts: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return check_range(facts, "oee", lo, hi).select(
        "run_id", "availability", "performance", "quality", "oee"
    )


def check_reason_category(reasons: DataFrame, values=ACCEPTED_CATEGORIES) -> DataFrame:
    return check_accepted_values(reasons, "reason_category", values).select(
        "reason_category", F.col("rows").cast("long").alias("reason_rows")
    )


def check_run_balance(facts: DataFrame) -> DataFrame:
    """Runs whose minutes (run + downtime vs planned) or counts (good + scrap vs total) disagree."""
    time_ok = (F.col("run_time_min") + F.col("downtime_min")) == F.col("planned_time_min")
    count_ok = (F.col("good_count") + F.col("scrap_count")) == F.col("total_count")
    return (
        facts.withColumns({"time_balanced": time_ok, "count_balanced": count_ok})
        .where(~F.coalesce(F.col("time_balanced"), F.lit(True))
               | ~F.coalesce(F.col("count_balanced"), F.lit(True)))
        .select(
            "run_id", "planned_time_min", "run_time_min", "downtime_min", "total_count",
            "good_count", "scrap_count", "time_balanced", "count_balanced",
        )
    )


def check_event_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Events without a run, or whose machine or date differs from their run's.

    The run side is reduced to its distinct (run, machine, date) triples
    first; an event whose run id matches nothing is 'missing_run'.
    """
    pairs = (
        runs.where(F.col("run_id").isNotNull())
        .select(
            F.col("run_id").alias("_r_id"),
            F.col("machine_id").alias("run_machine_id"),
            F.col("production_date").alias("run_production_date"),
        )
        .distinct()
    )
    ev = events.select("event_id", "run_id", "machine_id", "production_date")
    j = ev.join(pairs, ev["run_id"] == pairs["_r_id"], "left")
    missing = F.col("_r_id").isNull()
    same = F.col("machine_id").eqNullSafe(F.col("run_machine_id")) & F.col(
        "production_date"
    ).eqNullSafe(F.col("run_production_date"))
    return j.where(missing | ~same).select(
        "event_id", "run_id", "machine_id", "production_date", "run_machine_id",
        "run_production_date",
        F.when(missing, F.lit("missing_run")).otherwise(F.lit("mismatch")).alias("issue"),
    )


def check_operator_shift(runs: DataFrame, operators: DataFrame) -> DataFrame:
    """Runs paired with an operator row whose home shift differs from the run's."""
    ops = operators.where(F.col("operator_id").isNotNull() & F.col("shift_id").isNotNull()).select(
        F.col("operator_id").alias("_o_id"), F.col("shift_id").alias("operator_shift_id")
    )
    r = runs.where(F.col("shift_id").isNotNull()).select(
        "run_id", "operator_id", F.col("shift_id").alias("run_shift_id")
    )
    return (
        r.join(ops, r["operator_id"] == ops["_o_id"], "inner")
        .where(F.col("run_shift_id") != F.col("operator_shift_id"))
        .select("run_id", "operator_id", "run_shift_id", "operator_shift_id")
    )


def check_run_grain(runs: DataFrame) -> DataFrame:
    """(date, shift, machine) combinations carried by more than one run row."""
    keys = ["production_date", "shift_id", "machine_id"]
    present = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    return (
        runs.where(present)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("run_rows"),
            F.count_distinct("run_id").cast("long").alias("distinct_runs"),
        )
        .where(F.col("run_rows") > 1)
    )


def run_ref_check(facts: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return check_relationship(facts.select("run_id", fk), fk, parent, pk).select("run_id", fk)


def event_ref_check(events: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return check_relationship(events.select("event_id", fk), fk, parent, pk).select(
        "event_id", fk
    )


# --- quarantine --------------------------------------------------------------

QUARANTINE_RULES = (
    "duplicate_run_id", "machine_missing", "machine_unknown", "product_unknown",
    "operator_unknown",
)


def _known(df: DataFrame, key: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    ids = (
        parent.select(F.col(pk).alias(f"_{flag}"))
        .where(F.col(f"_{flag}").isNotNull())
        .distinct()
    )
    return df.join(ids, df[key] == ids[f"_{flag}"], "left").withColumn(
        flag, F.col(f"_{flag}").isNotNull()
    ).drop(f"_{flag}")


def classify_runs(
    runs: DataFrame, machines: DataFrame, products: DataFrame, operators: DataFrame
) -> DataFrame:
    """Runs with ``reasons``: the key rules each row fails, in rule order (empty if none).

    Parents are reduced to their distinct ids before the joins, so no run row
    is repeated; run ids are counted with a grouped count joined back.
    """
    dup_ids = (
        runs.groupBy(F.col("run_id").alias("_dup_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_dup_id")
    )
    cols = runs.columns
    df = runs.join(dup_ids, runs["run_id"] == dup_ids["_dup_id"], "left").withColumn(
        "_dup", F.col("_dup_id").isNotNull()
    ).drop("_dup_id")
    df = _known(df, "machine_id", machines, "machine_id", "_m_ok")
    df = _known(df, "product_id", products, "product_id", "_p_ok")
    df = _known(df, "operator_id", operators, "operator_id", "_o_ok")
    checks = [
        F.when(F.col("_dup"), F.lit(QUARANTINE_RULES[0])),
        F.when(F.col("machine_id").isNull(), F.lit(QUARANTINE_RULES[1])),
        F.when(F.col("machine_id").isNotNull() & ~F.col("_m_ok"), F.lit(QUARANTINE_RULES[2])),
        F.when(F.col("product_id").isNotNull() & ~F.col("_p_ok"), F.lit(QUARANTINE_RULES[3])),
        F.when(F.col("operator_id").isNotNull() & ~F.col("_o_ok"), F.lit(QUARANTINE_RULES[4])),
    ]
    return df.select(*cols, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("reasons"))


def split_runs(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean runs without ``reasons``, quarantined runs with them)."""
    bad = F.size("reasons") > 0
    return classified.where(~bad).drop("reasons"), classified.where(bad)
