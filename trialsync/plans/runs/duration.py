"""Linear regression model of sync run duration."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.plans.runs.audit import line_order, sessionize_runs
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder

_PREDICTORS = ("rows_saved", "store_failures")


def least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> tuple[float, dict[str, float]]:
    """Fit ordinary least squares with a single aggregation and return the intercept and weights.

    Uses the minimum-norm solution for constant or collinear predictors, where the ``pyspark.ml``
    solver would fall back to an approximate iterative method.
    """
    columns = [*predictors, target]
    means, covariances = df.agg(
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.covar_pop(a, b) for a, b in product(predictors, columns))),
    ).first()
    if means[-1] is None:
        return 0.0, dict.fromkeys(predictors, 0.0)
    covariances = np.reshape(covariances, (len(predictors), len(columns)))
    stddev = np.sqrt(covariances.diagonal())
    stddev = np.where(stddev > 0, stddev, 1.0)
    correlations = covariances[:, :-1] / np.outer(stddev, stddev)
    weights = (
        np.linalg.pinv(correlations, rcond=1e-12)
        @ (covariances[:, -1] / stddev)
        / stddev
    )
    return float(means[-1] - weights @ means[:-1]), dict(
        zip(predictors, weights.tolist())
    )


def sync_duration_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a linear model of run duration on rows saved and state store failures.

    Writes the intercept and the weights, in milliseconds, to ``duration_model``. Returns the
    completed runs, each with its expected duration.
    """
    log = read_table(spark, source, "sync_log")
    completed = sessionize_runs(log, line_order(log)).filter(
        F.col("status") == "COMPLETED"
    )
    runs = materialize(completed.select("start_line_id", "duration_ms", *_PREDICTORS))
    intercept, weights = least_squares(runs, _PREDICTORS, "duration_ms")

    coefficients = {
        "intercept": intercept,
        **{f"{name}_weight": weights[name] for name in _PREDICTORS},
    }
    model = spark.range(1, numPartitions=1).select(
        *(F.lit(v).alias(n) for n, v in coefficients.items())
    )
    write_table(model, f"{resolve_output_folder(spark, output)}/duration_model")
    expected_ms = sum(
        (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
    )
    return runs.withColumn("expected_ms", expected_ms)
