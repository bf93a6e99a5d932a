"""Find coverage gaps between date intervals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_coverage_gaps(
    keys: DataFrame, intervals: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the start, end and length of each maximal uncovered date range per key in ``keys``.

    ``intervals`` has the key columns and inclusive ``start`` and ``end`` dates; a null end means
    open-ended. Intervals are clipped to the period and reduced to the longest per start date, so
    each window partition has at most one row per day, regardless of the number of intervals.
    """
    key = keys.columns
    first = F.lit(first_day)
    last = F.lit(last_day)
    clipped = (
        intervals.filter(F.col("start").isNotNull())
        .select(
            *key,
            F.greatest("start", first).alias("start"),
            F.least("end", last).alias("end"),
        )
        .filter(F.col("start") <= F.col("end"))
    )
    # An empty sentinel interval after the period closes the last gap and marks a requested key.
    sentinel_date = F.lit(last_day + timedelta(days=1))
    sentinels = keys.select(*key, sentinel_date.alias("start"), last.alias("end"))
    longest = (
        clipped.union(sentinels).groupBy(*key, "start").agg(F.max("end").alias("end"))
    )

    window = Window.partitionBy(*key).orderBy("start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = longest.select(
        *key,
        F.coalesce(F.date_add(F.max("end").over(preceding_window), 1), first).alias(
            "gap_start"
        ),
        F.date_sub("start", 1).alias("gap_end"),
        (F.max("start").over(full_window) == sentinel_date).alias("wanted"),
    )
    return (
        gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("wanted") & (F.col("gap_days") > 0))
        .drop("wanted")
    )
