"""Threshold sweeps: one aggregation, one output row per threshold.

A report that asks the same question for thresholds 5, 10, ..., 100 computes every
threshold's aggregate in one pass (conditional aggregates) and then turns the single
wide row - or one wide row per group - into rows with ``inline``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def threshold_band_sql(value_sql: str, thresholds: Sequence[int]) -> str:
    """SQL for the smallest threshold strictly above ``value_sql``; NULL when none is.

    For sorted thresholds, ``value < t`` holds exactly when the band is ``<= t``, so
    counting by band and summing bands is the same as comparing with each threshold.
    """
    branches = " ".join(f"WHEN {value_sql} < {int(t)} THEN {int(t)}" for t in sorted(set(thresholds)))
    return f"CASE {branches} END"


def threshold_band(value_sql: str, thresholds: Sequence[int]) -> Column:
    """The band of ``threshold_band_sql`` as a column."""
    return F.expr(threshold_band_sql(value_sql, thresholds))


def threshold_sweep(df: DataFrame, thresholds: Sequence[int],
                    measures: Callable[[int], dict[str, str]],
                    group_cols: Sequence[str] = (),
                    threshold_name: str = "threshold_miles") -> DataFrame:
    """One row per group and threshold, with the aggregates ``measures(t)``.

    ``measures(t)`` returns the named aggregate SQL expressions of threshold ``t``; all
    thresholds share one aggregation of ``df``, and the wide result is turned into rows
    with ``inline``.
    """
    thresholds = [int(t) for t in thresholds]
    names: list[str] = []
    aggs: list[Column] = []
    for i, t in enumerate(thresholds):
        m = measures(t)
        if not names:
            names = list(m)
        aggs.extend(F.expr(f"{m[n]} AS `_{n}_{i}`") for n in names)
    wide = df.groupBy(*group_cols).agg(*aggs)
    structs = ", ".join(
        "struct(" + ", ".join([f"CAST({t} AS INT) AS {threshold_name}"]
                              + [f"`_{n}_{i}` AS {n}" for n in names]) + ")"
        for i, t in enumerate(thresholds))
    return wide.select(*group_cols, F.expr(f"inline(array({structs}))"))
