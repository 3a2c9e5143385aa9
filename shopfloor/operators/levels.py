"""Periods of steady OEE: when did a machine become better or worse?"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that a period lasts at least.
SHORTEST = 7
#: Costs this close count as equal.
ROUNDING = 1e-9


def cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the level of a series changes, by binary segmentation.

    A stretch costs the sum of squared differences from its mean. It is cut where both parts cost
    least, if this saves more than the day-to-day variation explains, and then its parts
    likewise. Running sums give the cost of any stretch at once.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values - values.mean(), (values - values.mean()) ** 2))
    variation = (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
    least_gain = 2 * log(n) * variation + ROUNDING

    def cost(a, b):
        return squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)

    found, open_ = [], [(0, n)]
    while open_:
        a, b = open_.pop()
        at = np.arange(a + shortest, b - shortest + 1)
        if len(at):
            parts = cost(a, at) + cost(at, b)
            first = np.flatnonzero(parts <= parts.min() + ROUNDING)[0]
            best = at[first]
            if cost(a, b) - parts[first] > least_gain:
                found.append(int(best))
                open_ += [(a, best), (best, b)]
    return sorted(found)


def level_shifts(daily: DataFrame) -> DataFrame:
    """Divide each machine's ``oee`` per ``production_date`` into periods of steady level.

    Returns first and last day, days, mean OEE and its change from the period before. A task
    holds the days of one machine, whose number the calendar bounds.
    """

    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("production_date")
        values, dates = days["oee"].to_numpy(), days["production_date"].to_numpy()
        ends = [0, *cuts(values), len(values)]
        parts = list(zip(ends, ends[1:]))
        return pd.DataFrame({
            "machine_id": days["machine_id"].iloc[0], "from_date": [dates[a] for a, _ in parts], "to_date": [dates[b - 1] for _, b in parts],
            "days": [b - a for a, b in parts], "mean_oee": [values[a:b].mean() for a, b in parts],
        })

    schema = "machine_id string, from_date date, to_date date, days long, mean_oee double"
    levels = daily.select("machine_id", "production_date", "oee").groupBy("machine_id").applyInPandas(run, schema)
    before = F.lag("mean_oee").over(Window.partitionBy("machine_id").orderBy("from_date"))
    return levels.withColumn("change", F.col("mean_oee") - before)
