"""DuckDB SQL stating what each query in :mod:`shopfloor.queries` returns.

Each statement reads the raw tables as views named after them
(``production_runs``, ``machines``, ...) and is written straight from the
definition of the result, without the Spark plan's shortcuts: the tests run
it in DuckDB over the same Parquet files and compare rows.
"""

from __future__ import annotations


def _r4(x: str) -> str:
    return f"round(({x}) * 10000.0::DOUBLE) / 10000.0::DOUBLE"


FCT_DOWNTIME = """
SELECT event_id, run_id, machine_id, reason_id, production_date, duration_min
FROM downtime_events
"""

DATE_BOUNDS = "SELECT min(production_date) AS lo, max(production_date) AS hi FROM production_runs"

DIM_MACHINES = "SELECT machine_id, machine_name, production_line, ideal_cycle_time_sec FROM machines"
DIM_PRODUCTS = "SELECT product_id, product_name, product_category FROM products"
DIM_SHIFTS = "SELECT shift_id, shift_name, start_hour, end_hour FROM shifts"
DIM_DOWNTIME_REASONS = (
    "SELECT reason_id, reason_description, reason_category FROM downtime_reasons"
)
DIM_OPERATORS = """
SELECT o.operator_id, o.operator_name, o.shift_id, s.shift_name
FROM operators o LEFT JOIN shifts s ON o.shift_id = s.shift_id
"""


DOWNTIME_WIDE = """
SELECT e.event_id, e.run_id, e.reason_id, e.duration_min, r.reason_description, r.reason_category,
       p.machine_id, p.production_date, p.shift_id, p.product_id, p.operator_id
FROM downtime_events e
LEFT JOIN downtime_reasons r ON e.reason_id = r.reason_id
LEFT JOIN production_runs p ON e.run_id = p.run_id
"""


# --- checks ---------------------------------------------------------------


CHECK_REASON_CATEGORY = """
SELECT reason_category, count(*)::BIGINT AS reason_rows FROM downtime_reasons
WHERE reason_category IS NOT NULL AND reason_category NOT IN ('Planejada', 'Não planejada')
GROUP BY reason_category
"""


CHECK_EVENT_MACHINE_REF = """
SELECT event_id, machine_id FROM downtime_events e
WHERE machine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = e.machine_id)
"""

CHECK_EVENT_REASON_REF = """
SELECT event_id, reason_id FROM downtime_events e
WHERE reason_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM downtime_reasons r WHERE r.reason_id = e.reason_id)
"""


CHECK_EVENT_RUN = """
WITH pairs AS (SELECT DISTINCT run_id, machine_id, production_date FROM production_runs)
SELECT e.event_id, e.run_id, e.machine_id, e.production_date,
       NULL::VARCHAR AS run_machine_id, NULL::DATE AS run_production_date, 'missing_run' AS issue
FROM downtime_events e
WHERE e.run_id IS NULL OR NOT EXISTS (SELECT 1 FROM production_runs p WHERE p.run_id = e.run_id)
UNION ALL
SELECT e.event_id, e.run_id, e.machine_id, e.production_date, p.machine_id, p.production_date,
       'mismatch'
FROM downtime_events e JOIN pairs p ON e.run_id = p.run_id
WHERE e.machine_id IS DISTINCT FROM p.machine_id OR e.production_date IS DISTINCT FROM p.production_date
"""

CHECK_OPERATOR_SHIFT = """
SELECT r.run_id, r.operator_id, r.shift_id AS run_shift_id, o.shift_id AS operator_shift_id
FROM production_runs r JOIN operators o ON r.operator_id = o.operator_id
WHERE r.shift_id IS NOT NULL AND o.shift_id IS NOT NULL AND r.shift_id <> o.shift_id
"""

CHECK_RUN_GRAIN = """
SELECT production_date, shift_id, machine_id, count(*)::BIGINT AS run_rows,
       count(DISTINCT run_id)::BIGINT AS distinct_runs
FROM production_runs
WHERE production_date IS NOT NULL AND shift_id IS NOT NULL AND machine_id IS NOT NULL
GROUP BY production_date, shift_id, machine_id HAVING count(*) > 1
"""

# --- downtime ---------------------------------------------------------------

def _pareto(source: str, within: str = "") -> str:
    part = f"PARTITION BY {within}" if within else ""
    sel = f"{within}, " if within else ""
    return f"""
WITH g AS (SELECT {sel}reason_id, count(*)::BIGINT AS events,
                  coalesce(sum(duration_min), 0)::BIGINT AS minutes
           FROM ({source}) src GROUP BY {sel}reason_id),
w AS (SELECT *,
        row_number() OVER ({part} ORDER BY minutes DESC, reason_id ASC NULLS LAST)::BIGINT AS rank,
        sum(minutes) OVER ({part} ORDER BY minutes DESC, reason_id ASC NULLS LAST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(minutes) OVER ({part}) AS total
      FROM g)
SELECT {sel}reason_id, events, minutes, rank,
       {_r4("minutes::DOUBLE / nullif(total, 0)::DOUBLE")} AS share,
       {_r4("cum::DOUBLE / nullif(total, 0)::DOUBLE")} AS cumulative_share,
       (cum - minutes) < 0.8 * total AS is_vital
FROM w
"""


DOWNTIME_PARETO = _pareto("SELECT reason_id, duration_min FROM downtime_events")

DOWNTIME_PARETO_BY_LINE = _pareto(
    """
    SELECT l.production_line, e.reason_id, e.duration_min
    FROM downtime_events e
    LEFT JOIN (SELECT DISTINCT machine_id, production_line FROM machines
               WHERE production_line IS NOT NULL) l ON e.machine_id = l.machine_id
    """,
    within="production_line",
)

_FAILURES = """
flagged AS (
    SELECT e.*, EXISTS (SELECT 1 FROM downtime_reasons r
                        WHERE r.reason_id = e.reason_id AND r.reason_category = 'Não planejada')
                AS failure
    FROM downtime_events e
)
"""

MTBF_MTTR_BY_MACHINE = f"""
WITH {_FAILURES},
ids AS (SELECT machine_id FROM production_runs WHERE machine_id IS NOT NULL
        UNION SELECT machine_id FROM downtime_events WHERE machine_id IS NOT NULL),
up AS (SELECT machine_id, coalesce(sum(run_time_min), 0) AS run_minutes
       FROM production_runs GROUP BY machine_id),
down AS (SELECT machine_id, count(*) FILTER (WHERE failure) AS failures,
                coalesce(sum(duration_min) FILTER (WHERE failure), 0) AS failure_minutes
         FROM flagged GROUP BY machine_id),
t AS (SELECT ids.machine_id, coalesce(up.run_minutes, 0)::BIGINT AS run_minutes,
             coalesce(down.failures, 0)::BIGINT AS failures,
             coalesce(down.failure_minutes, 0)::BIGINT AS failure_minutes
      FROM ids LEFT JOIN up ON ids.machine_id = up.machine_id
      LEFT JOIN down ON ids.machine_id = down.machine_id)
SELECT *, {_r4("run_minutes::DOUBLE / nullif(failures, 0)::DOUBLE")} AS mtbf_min,
       {_r4("failure_minutes::DOUBLE / nullif(failures, 0)::DOUBLE")} AS mttr_min
FROM t
"""

MTBF_MTTR_PLANT = f"""
WITH {_FAILURES},
t AS (SELECT (SELECT coalesce(sum(run_time_min), 0) FROM production_runs)::BIGINT AS run_minutes,
             (SELECT count(*) FROM flagged WHERE failure)::BIGINT AS failures,
             (SELECT coalesce(sum(duration_min), 0) FROM flagged WHERE failure)::BIGINT
                 AS failure_minutes)
SELECT *, {_r4("run_minutes::DOUBLE / nullif(failures, 0)::DOUBLE")} AS mtbf_min,
       {_r4("failure_minutes::DOUBLE / nullif(failures, 0)::DOUBLE")} AS mttr_min
FROM t
"""

DOWNTIME_BY_CATEGORY_MONTH = """
WITH counted AS (
    SELECT strftime(production_date, '%Y-%m') AS year_month, count(*)::BIGINT AS events
    FROM downtime_events GROUP BY 1
),
joined AS (
    SELECT strftime(e.production_date, '%Y-%m') AS year_month,
           coalesce(sum(e.duration_min) FILTER (WHERE r.reason_category = 'Planejada'), 0)
               AS planned_minutes,
           coalesce(sum(e.duration_min) FILTER (WHERE r.reason_category = 'Não planejada'), 0)
               AS unplanned_minutes,
           coalesce(sum(e.duration_min) FILTER (WHERE r.reason_category IS NULL
               OR r.reason_category NOT IN ('Planejada', 'Não planejada')), 0) AS other_minutes
    FROM downtime_events e LEFT JOIN downtime_reasons r ON e.reason_id = r.reason_id
    GROUP BY 1
)
SELECT c.year_month, c.events, j.planned_minutes::BIGINT AS planned_minutes,
       j.unplanned_minutes::BIGINT AS unplanned_minutes, j.other_minutes::BIGINT AS other_minutes
FROM counted c JOIN joined j ON c.year_month IS NOT DISTINCT FROM j.year_month
"""

REASON_MONTHLY_TREND = """
SELECT reason_id, strftime(production_date, '%Y-%m') AS year_month, count(*)::BIGINT AS events,
       coalesce(sum(duration_min), 0)::BIGINT AS minutes
FROM downtime_events GROUP BY 1, 2
"""

DOWNTIME_BY_MACHINE = """
WITH counted AS (
    SELECT machine_id, count(*)::BIGINT AS events, coalesce(sum(duration_min), 0)::BIGINT AS minutes
    FROM downtime_events GROUP BY machine_id
),
joined AS (
    SELECT e.machine_id,
           coalesce(sum(e.duration_min) FILTER (WHERE r.reason_category = 'Planejada'), 0)
               AS planned_minutes,
           coalesce(sum(e.duration_min) FILTER (WHERE r.reason_category = 'Não planejada'), 0)
               AS unplanned_minutes
    FROM downtime_events e LEFT JOIN downtime_reasons r ON e.reason_id = r.reason_id
    GROUP BY e.machine_id
)
SELECT c.machine_id, c.events, c.minutes, j.planned_minutes::BIGINT AS planned_minutes,
       j.unplanned_minutes::BIGINT AS unplanned_minutes
FROM counted c JOIN joined j ON c.machine_id IS NOT DISTINCT FROM j.machine_id
"""

RAW_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
    for t in ("machines", "products", "operators", "shifts", "downtime_reasons",
              "production_runs", "downtime_events")
)


ROW_COUNTS = RAW_ROW_COUNTS
FULL_REFRESH = RAW_ROW_COUNTS

_RAW_COLUMNS = {
    "machines": "machine_id,machine_name,production_line,ideal_cycle_time_sec",
    "products": "product_id,product_name,product_category",
    "operators": "operator_id,operator_name,shift_id",
    "shifts": "shift_id,shift_name,start_hour,end_hour",
    "downtime_reasons": "reason_id,reason_description,reason_category",
    "production_runs": "run_id,production_date,shift_id,machine_id,product_id,operator_id,"
    "planned_time_min,run_time_min,total_count,good_count,scrap_count",
    "downtime_events": "event_id,run_id,machine_id,production_date,reason_id,duration_min",
}

STAGING_VIEWS = " UNION ALL ".join(
    f"SELECT 'stg_{t}' AS view_name, '{cols}' AS columns, count(*)::BIGINT AS row_count FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
)


QUARANTINE_RUNS = """
WITH dup AS (SELECT run_id FROM production_runs GROUP BY run_id HAVING count(*) > 1),
r AS (
    SELECT p.*, list_filter([
        CASE WHEN p.run_id IN (SELECT run_id FROM dup) THEN 'duplicate_run_id' END,
        CASE WHEN p.machine_id IS NULL THEN 'machine_missing' END,
        CASE WHEN p.machine_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM machines m WHERE m.machine_id = p.machine_id) THEN 'machine_unknown' END,
        CASE WHEN p.product_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM products x WHERE x.product_id = p.product_id) THEN 'product_unknown' END,
        CASE WHEN p.operator_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM operators o WHERE o.operator_id = p.operator_id)
            THEN 'operator_unknown' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM production_runs p
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def statement(name: str) -> str | None:
    """The statement for query ``name``, or None when none is stated."""
    return globals().get(name.upper())
