"""OEE ratios as Spark column expressions.

All arithmetic is in double, every divisor is guarded (Spark runs in ANSI
mode, where a zero divisor raises), and ratios are rounded to four decimals
half away from zero by scaling to ten-thousandths first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dbl(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def round_half_away(y: Column) -> Column:
    """Round a double to a whole number, half away from zero, exactly.

    Doubling is exact in binary floating point, so the halves in ``|y|`` are counted
    and then paired without error. This equals ``round(y, 0)`` without a decimal per row.
    ``y`` occurs only twice, because nested ratios copy it wherever a filter moves
    below their projection, and generated code has a size limit.
    """
    halves = F.floor(F.abs(y) * F.lit(2.0))
    # Adding zero turns -0.0 into 0.0.
    return F.signum(y) * F.shiftright(halves + F.lit(1), 1).cast("double") + F.lit(0.0)


def zero_if_null(c: Column) -> Column:
    """Missing totals (a run without events) count as 0."""
    return F.coalesce(c, F.lit(0))


def r4(x: Column) -> Column:
    """Round to four decimals, half away from zero: round(x * 10000) / 10000."""
    return round_half_away(x * F.lit(10000.0)) / F.lit(10000.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den in double; NULL when either is NULL or den is 0."""
    return F.when(dbl(den) != 0, dbl(num) / dbl(den))


def availability(run_min: Column, planned_min: Column) -> Column:
    """Run time over planned time. Not capped: a run longer than planned scores above 1."""
    return r4(ratio(run_min, planned_min))


def performance(total: Column, run_min: Column, cycle_sec: Column) -> Column:
    """Pieces made over pieces possible at the ideal cycle time, capped at 1.0.

    Pieces possible is run minutes * 60 / cycle seconds. When the ratio is NULL
    (unknown machine, zero cycle time, zero run time, NULL input) the score is
    1.0, because ``least`` skips NULLs.
    """
    ideal_pieces = ratio(dbl(run_min) * F.lit(60.0), cycle_sec)
    return F.least(r4(ratio(total, ideal_pieces)), F.lit(1.0))


def quality(good: Column, total: Column) -> Column:
    """Good pieces over total pieces. Not capped; scrap_count plays no part."""
    return r4(ratio(good, total))


def oee(a: Column, p: Column, q: Column) -> Column:
    """r4(a * p * q) over the already rounded components, left to right."""
    return r4(a * p * q)


# --- roll-ups -------------------------------------------------------------
#
# A run-level ratio is a whole number of ten-thousandths. The "mean" roll-up
# therefore sums those whole numbers as longs and counts the non-NULL values;
# both partials are additive, so they can be pre-aggregated per group and
# summed again at coarser levels, and the result does not depend on how the
# rows were partitioned.

RATIOS = ("availability", "performance", "quality", "oee")


def units(c: Column) -> Column:
    """A four-decimal ratio as a whole number of ten-thousandths."""
    return round_half_away(c * F.lit(10000.0)).cast("long")


def mean_partials(cols=RATIOS) -> list[Column]:
    """Additive partials of the mean of each ratio: sum of units and count."""
    out = []
    for c in cols:
        out.append(F.sum(units(F.col(c))).alias(f"_s_{c}"))
        out.append(F.count(F.col(c)).alias(f"_n_{c}"))
    return out


def merge_partials(cols=RATIOS) -> list[Column]:
    """Re-aggregate partials produced by :func:`mean_partials`."""
    out = []
    for c in cols:
        out.append(F.sum(f"_s_{c}").alias(f"_s_{c}"))
        out.append(F.sum(f"_n_{c}").alias(f"_n_{c}"))
    return out


def exact_mean(s: str, n: str) -> Column:
    """sum / count of ten-thousandths, rounded half away from zero, as a ratio.

    Integer arithmetic only: round(s / n) = sign(s) * ((2|s| + n) div 2n).
    """
    q = F.expr(f"signum({s}) * ((2 * abs({s}) + {n}) div (2 * {n}))")
    return F.when(F.col(n) > 0, q.cast("double") / F.lit(10000.0))


def finish_means(cols=RATIOS) -> list[Column]:
    return [exact_mean(f"_s_{c}", f"_n_{c}").alias(c) for c in cols]


def mean_ratios(cols=RATIOS) -> list[Column]:
    """Aggregate expressions for the exact mean of each ratio, in one pass.

    Usable directly in ``agg``; equal to finishing :func:`mean_partials`.
    """
    out = []
    for c in cols:
        s = F.sum(units(F.col(c)))
        n = F.count(F.col(c))
        out.append(F.when(n > 0, _rounded_mean(s, n)).alias(c))
    return out


def _rounded_mean(s: Column, n: Column) -> Column:
    """round(s / n) / 10000 for whole ten-thousandths, in integer arithmetic.

    round(s / n) = sign(s) * ((2|s| + n) div 2n); the division is exact
    because the remainder is taken off first.
    """
    num = F.abs(s) * 2 + n
    den = n * 2
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return (F.signum(s) * whole.cast("long")).cast("double") / F.lit(10000.0)
