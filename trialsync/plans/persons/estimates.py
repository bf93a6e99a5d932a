"""Approximate aggregates over the full person feed, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.text import normalise_lowercase, empty_to_null
from trialsync.functions.times import seconds_between, strict_time
from trialsync.operators.rows import compute_once
from trialsync.sources.tables import read_table

# 2^14 registers give a standard error of about 0.8%. Sketches of small studies stay compact.
_HLL_PRECISION = 14

# Quantiles have a relative rank error of at most 1/5000.
_QUANTILE_ACCURACY = 5000
_LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def approx_study_headcount(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct people per study, by email, over the full feed history."""
    sketch = F.hll_sketch_agg(
        empty_to_null(normalise_lowercase("email__clin")), _HLL_PRECISION
    )
    headcount = F.hll_sketch_estimate(sketch)
    return (
        read_table(spark, source, "study_persons")
        .filter(F.col("study__clin").isNotNull())
        .groupBy("study__clin")
        .agg(F.count("*").alias("row_count"), headcount.alias("people_estimate"))
    )


def approx_landing_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly ingestion lag of person changes in seconds, to size the lookback window."""
    lag = seconds_between(strict_time(F.col("modified_date__v")), F.col("landed_at"))
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_once(read_table(spark, source, "study_persons"), lag=lag.cast("double"))
        .filter(F.col("lag").isNotNull())
        .groupBy(
            F.trunc(F.col("landed_at").cast("date"), "month").alias("landed_month")
        )
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
            F.max("lag").alias("max_lag"),
        )
    )
