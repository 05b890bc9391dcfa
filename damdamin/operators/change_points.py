"""Dates on which a share changed for good: the best cut of a daily series into periods."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PERIODS = "start_date date, end_date date, n long, neg_share double, change double"


def best_periods(n: np.ndarray, k: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut days with ``n`` posts, ``k`` of them negative, into periods (first day, day after the
    last).  A period costs its negative log-likelihood under one share, and ``penalty``.  Ties go
    to fewer periods, then to the earlier start where two cuts first differ."""
    days = len(n)
    posts, hits = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, k))
    cost, count, end = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)

    def entropy(part, whole):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(part > 0, -part * np.log(part / whole), 0.0)

    for i in range(days - 1, -1, -1):
        whole, negative = posts[i + 1:] - posts[i], hits[i + 1:] - hits[i]
        total = entropy(negative, whole) + entropy(whole - negative, whole) + penalty + cost[i + 1:]
        tied = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = tied[np.argmin(count[i + 1 + tied])]
        cost[i], count[i], end[i] = total[best], count[i + 1 + best] + 1, i + 1 + best
    periods, i = [], 0
    while i < days:
        periods.append((i, int(end[i])))
        i = int(end[i])
    return periods


def change_points(daily: DataFrame, by: str = "topic") -> DataFrame:
    """The periods of each series of ``daily`` (``by``, day, n, n_negative).  A series has one row
    per day, so it is small however many posts there are."""
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        n, k = series["n"].to_numpy(), series["n_negative"].to_numpy()
        rows, before = [], None
        for first, end in best_periods(n, k, 2 * np.log(n.sum())):
            share = k[first:end].sum() / n[first:end].sum()
            rows.append((series[by].iloc[0], series["day"].iloc[first], series["day"].iloc[end - 1],
                         n[first:end].sum(), share, None if before is None else share - before))
            before = share
        return pd.DataFrame(rows, columns=[by, "start_date", "end_date", "n", "neg_share", "change"])

    return daily.groupBy(by).applyInPandas(cut, f"{by} string, {PERIODS}")
