"""Declared schemas of the seven raw tables and the eight marts, and the
business constants that the models default to."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, B = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Reason categories, spelled exactly as the MES writes them (composed "ã").
PLANNED = "Planejada"
UNPLANNED = "Não planejada"
ACCEPTED_CATEGORIES = (PLANNED, UNPLANNED)

# Full Portuguese month names, January to December.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# World-class OEE target used by the per-machine report.
OEE_TARGET = 0.85
# Share of total downtime that the "vital few" causes cover in the Pareto.
PARETO_CUTOFF = 0.8

RAW = {
    "machines": _struct(
        ("machine_id", S), ("machine_name", S), ("production_line", S), ("ideal_cycle_time_sec", L)
    ),
    "products": _struct(("product_id", S), ("product_name", S), ("product_category", S)),
    "operators": _struct(("operator_id", S), ("operator_name", S), ("shift_id", S)),
    "shifts": _struct(("shift_id", S), ("shift_name", S), ("start_hour", L), ("end_hour", L)),
    "downtime_reasons": _struct(
        ("reason_id", S), ("reason_description", S), ("reason_category", S)
    ),
    "production_runs": _struct(
        ("run_id", S), ("production_date", DT), ("shift_id", S), ("machine_id", S),
        ("product_id", S), ("operator_id", S), ("planned_time_min", L), ("run_time_min", L),
        ("total_count", L), ("good_count", L), ("scrap_count", L),
    ),
    "downtime_events": _struct(
        ("event_id", S), ("run_id", S), ("machine_id", S), ("production_date", DT),
        ("reason_id", S), ("duration_min", L),
    ),
}

RAW_TABLES = tuple(RAW)

# Written by the machine controllers, not part of the MES export: plant clock, no time zone.
STOP_LOG = _struct(
    ("stop_id", L), ("machine_id", S), ("reason_id", S),
    ("stopped_at", T.TimestampNTZType()), ("restarted_at", T.TimestampNTZType()),
)

MARTS = {
    "dim_machines": RAW["machines"],
    "dim_products": RAW["products"],
    "dim_operators": _struct(
        ("operator_id", S), ("operator_name", S), ("shift_id", S), ("shift_name", S)
    ),
    "dim_shifts": RAW["shifts"],
    "dim_downtime_reasons": RAW["downtime_reasons"],
    "dim_dates": _struct(
        ("date_day", DT), ("year", L), ("month", L), ("day", L), ("year_month", S),
        ("month_name", S), ("day_of_week", L), ("is_weekend", B),
    ),
    "fct_production": _struct(
        ("run_id", S), ("production_date", DT), ("shift_id", S), ("machine_id", S),
        ("product_id", S), ("operator_id", S), ("planned_time_min", L), ("run_time_min", L),
        ("downtime_min", L), ("planned_downtime_min", L), ("unplanned_downtime_min", L),
        ("total_count", L), ("good_count", L), ("scrap_count", L), ("ideal_cycle_time_sec", L),
        ("availability", D), ("performance", D), ("quality", D), ("oee", D),
    ),
    "fct_downtime": _struct(
        ("event_id", S), ("run_id", S), ("machine_id", S), ("reason_id", S),
        ("production_date", DT), ("duration_min", L),
    ),
}

# Export order of the marts, facts first.
MART_TABLES = (
    "fct_production", "fct_downtime", "dim_machines", "dim_products", "dim_operators",
    "dim_shifts", "dim_dates", "dim_downtime_reasons",
)

# Marts that business tools load as one file each.
DIMENSIONS = tuple(n for n in MART_TABLES if n.startswith("dim_"))

# Key column of each mart, tested for uniqueness and presence.
MART_KEYS = {
    "dim_machines": "machine_id",
    "dim_products": "product_id",
    "dim_operators": "operator_id",
    "dim_shifts": "shift_id",
    "dim_downtime_reasons": "reason_id",
    "dim_dates": "date_day",
    "fct_production": "run_id",
    "fct_downtime": "event_id",
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
