"""Streaming template validation."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.validation import (
    validate_rows,
    error_counts,
    build_login_roster,
)
from trialsync.sources.site_lists import parse_study_lines
from trialsync.sources.tables import read_table, stream_table
from trialsync.storage.versioned import AppendLog, MergedTable
from trialsync.storage.workspace import materialize, resolve_output_folder
from trialsync.streaming.runner import run_foreach_batch

_COUNT_COLUMNS = ("row_count", "study_errors", "site_errors", "user_errors")
_VERDICT_SCHEMA = """
    upload_id bigint, row_count bigint, study_errors bigint, site_errors bigint,
    user_errors bigint, first_error_row_id bigint, released boolean
"""


def _aggregate_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("upload_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_error_row_id").alias("first_error_row_id"),
        F.bool_and("released").alias("released"),
    )


def verdict_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table holding each upload's running error counts and validation verdict."""
    return MergedTable(spark, f"{output}/verdicts", _aggregate_verdicts)


def stream_template_gate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming template rows and incrementally update each upload's verdict.

    Invalid rows are appended to ``errors``. An upload may span batches, and a later error revokes
    its release. Returns the ``verdicts`` table.
    """
    output = resolve_output_folder(spark, output)
    errors = AppendLog(spark, f"{output}/errors")
    verdicts = verdict_table(spark, output)
    is_invalid = F.col("code") != "OK"

    @cache
    def load_lookups() -> tuple[DataFrame, DataFrame]:
        """Load the lookup tables, materializing them once if there may be multiple batches."""
        study_sites = parse_study_lines(read_table(spark, source, "site_list_rows"))
        roster = build_login_roster(read_table(spark, source, "user_accounts"))
        if files_per_batch:
            return materialize(study_sites), materialize(roster)
        return study_sites, roster

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = materialize(
            validate_rows(batch, ["upload_id", "row_id"], *load_lookups()).drop(
                "errors"
            )
        )
        errors.append(validated.filter(is_invalid), batch_id)
        batch_verdicts = validated.groupBy("upload_id").agg(
            F.count("*").alias("row_count"),
            *error_counts(),
            F.min(F.when(is_invalid, F.col("row_id"))).alias("first_error_row_id"),
            F.bool_and(~is_invalid).alias("released"),
        )
        verdicts.merge(batch_verdicts, batch_id)

    import_rows = stream_table(spark, source, "import_rows", files_per_batch)
    columns = ("upload_id", "row_id", "user_name", "study", "site_access")
    run_foreach_batch(import_rows.select(*columns), output, process_batch)
    return verdicts.read(_VERDICT_SCHEMA)
