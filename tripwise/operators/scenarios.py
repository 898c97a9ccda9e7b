"""Electric-range sweeps over vehicle-days.

A scenario with electric range ``R`` splits every vehicle-day by its miles ``mpd``:
days with ``mpd <= R`` run on electricity, longer days burn gasoline.  For integer
ranges, ``mpd <= R`` holds exactly when ``ceil(mpd) <= R``, so vehicle-days collapse to
one row per month and whole-mile bin (bins outside the ranges are clipped to the
ends; days with NULL miles sit beyond every range and only count as days).  Per-bin
sums of gallon-equivalents (``mpd / mpg``) and inverse fuel economy (``1 / mpg``) then
give every range's legs as prefix and suffix sums over the bins:

* electric kWh of days within range: ``sum(mpd / mpg) / k`` over bins ``<= R``;
* gasoline of days beyond range: ``sum(mpd / mpg)`` over bins ``> R``;
* gasoline of the miles beyond range: ``sum(mpd / mpg) - R * sum(1 / mpg)`` over bins ``> R``.

The sums are exact decimals, so results do not depend on partitioning or row order,
and a sweep of a thousand ranges costs no more than one range: the vehicle-day table
is aggregated once, and only the small bin table is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_sweep(vehicle_days_mpg: DataFrame, ranges: Sequence[int],
                months: DataFrame | None = None, miles_col: str = "mpd",
                include: Column | None = None,
                month_sums: dict[str, Column] | None = None,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (yyyymm, range_miles): legs of every range over the joined vehicle-days.

    Output columns: ``gallons_within`` and ``gallons_over`` (sums of ``mpd / mpg`` of
    days within and beyond range), ``inverse_mpg_within`` / ``inverse_mpg_over``
    (sums of ``1 / mpg``), ``days_within`` (days with ``mpd <= R``) and
    ``vehicle_days`` (all days of the month, NULL miles included).  Days whose mpg is 0
    or NULL add nothing to the sums.

    ``include`` limits the legs and day counts to some vehicle-days; ``month_sums``
    (name to column) adds per-month totals over *all* vehicle-days, computed in the same
    aggregation, so a report needs one pass over the vehicle-days.  ``months`` (a
    ``yyyymm`` frame) chooses the output months; by default every month with a
    vehicle-day, taken from the same aggregate.  ``group_cols`` split every month
    further (for example by state); ``months`` then carries those columns too.
    """
    groups = [*group_cols, "yyyymm"]
    ranges = sorted({int(r) for r in ranges})
    lo, hi = ranges[0], ranges[-1] + 1
    month_sums = dict(month_sums or {})
    taken = F.lit(True) if include is None else F.coalesce(include, F.lit(False))
    miles = F.col(miles_col)
    mpg = F.col("epatmpg")
    usable = taken & mpg.isNotNull() & (mpg != 0)
    bins = (vehicle_days_mpg
            .select(*groups,
                    F.coalesce(F.greatest(F.least(F.ceil(miles), F.lit(hi)), F.lit(lo)),
                               F.lit(hi + 1)).cast("int").alias("bin"),
                    F.when(usable, miles / mpg).alias("gallons"),
                    F.when(usable & miles.isNotNull(), F.lit(1) / mpg).alias("inverse_mpg"),
                    (taken & miles.isNotNull()).cast("int").alias("has_miles"),
                    taken.cast("int").alias("taken"),
                    *[c.alias(f"_m_{n}") for n, c in month_sums.items()])
            .groupBy(*groups, "bin")
            .agg(F.sum("gallons").alias("gallons"),
                 F.sum("inverse_mpg").alias("inverse_mpg"),
                 F.sum("has_miles").cast("long").alias("days_with_miles"),
                 F.sum("taken").cast("long").alias("days"),
                 *[F.sum(f"_m_{n}").alias(f"_m_{n}") for n in month_sums]))
    sums = ["gallons", "inverse_mpg", "days_with_miles", "days",
            *[f"_m_{n}" for n in month_sums]]
    zero = {c: F.lit(0).cast(bins.schema[c].dataType) for c in sums}
    if months is None:
        # A month has few bins, so they are gathered and joined by its ranges without a second scan.
        row = F.struct("bin", F.lit(0).alias("is_range"), *sums)
        marks = F.transform(F.array(*[F.lit(r) for r in ranges]), lambda r: F.struct(
            r.alias("bin"), F.lit(1).alias("is_range"), *[zero[c].alias(c) for c in sums]))
        both = (bins.groupBy(*groups).agg(F.collect_list(row).alias("rows"))
                .select(*groups, F.inline(F.concat("rows", marks))))
    else:
        marks = months.select(*groups, F.explode(F.array(*[F.lit(r) for r in ranges])).alias("bin"))
        marks = marks.select(*groups, "bin", *[zero[c].alias(c) for c in sums], F.lit(1).alias("is_range"))
        both = bins.withColumn("is_range", F.lit(0)).unionByName(marks)
    order = Window.partitionBy(*groups).orderBy("bin", "is_range")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    month_total = Window.partitionBy(*groups)
    swept = both.select(
        *groups, "bin", "is_range",
        F.sum("gallons").over(upto).alias("gallons_within"),
        F.sum("gallons").over(after).alias("gallons_over"),
        F.sum("inverse_mpg").over(upto).alias("inverse_mpg_within"),
        F.sum("inverse_mpg").over(after).alias("inverse_mpg_over"),
        F.sum("days_with_miles").over(upto).alias("days_within"),
        F.sum("days").over(month_total).alias("vehicle_days"),
        *[F.sum(f"_m_{n}").over(month_total).alias(n) for n in month_sums])
    legs = ["gallons_within", "gallons_over", "inverse_mpg_within", "inverse_mpg_over"]
    return swept.where(F.col("is_range") == 1).select(
        *groups, F.col("bin").alias("range_miles"),
        *[F.coalesce(c, zero["gallons" if "gallons" in c else "inverse_mpg"]).alias(c) for c in legs],
        F.coalesce("days_within", F.lit(0).cast("long")).alias("days_within"),
        F.coalesce("vehicle_days", F.lit(0).cast("long")).alias("vehicle_days"),
        *[F.col(n) for n in month_sums])
