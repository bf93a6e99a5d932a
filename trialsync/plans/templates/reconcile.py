"""Second stage of a user import: reconcile each row with its CDMS response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.rows import latest
from trialsync.operators.running import running_count
from trialsync.plans.templates.validate import file_order
from trialsync.sources.responses import parse_responses, has_expired_session_error
from trialsync.sources.tables import read_table
from trialsync.storage.files import replace_table
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import resolve_output_folder, stage

_BATCH_KEY = ["upload_id", "batch_no"]
_USERS_SCHEMA = (
    "users array<struct<responseStatus: string, errors: array<struct<type: string>>>>"
)


def _assign_batch_positions(rows: DataFrame, batch_size: int) -> DataFrame:
    """Assign each row its batch number, 0-based index (``place``) and batch size (``batch_rows``)."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    running_counts = file_order(rows).scan(
        rows.select("row_id", "upload_id"),
        before=running_count().exclusive(),
        remaining=running_count().backwards(),
    )
    return running_counts.selectExpr(
        "row_id",
        "upload_id",
        f"int(before div {batch_size:d} + 1) AS batch_no",
        f"int(before % {batch_size:d}) AS place",
        f"least(before % {batch_size:d} + remaining, {batch_size:d}) AS batch_rows",
    )


def _get_latest_responses(calls: DataFrame) -> DataFrame:
    """Return the latest response for each batch.

    Expired-session errors are ignored because they do not indicate the batch's outcome.
    """
    status = F.col("http_status")
    is_failed = status.isNull() | (status >= 400) | F.col("response.errors").isNotNull()
    responses = parse_responses(calls, _USERS_SCHEMA).filter(
        ~has_expired_session_error()
    )
    responses = responses.select(
        *_BATCH_KEY, "call_id", is_failed.alias("failed"), "response.users"
    )
    return latest(responses, _BATCH_KEY, "call_id")


def reconcile_imports(
    rows: DataFrame, calls: DataFrame, batch_size: int = rules.IMPORT_BATCH_SIZE
) -> DataFrame:
    """Return each import row's ``outcome``, joining responses on the batch key to avoid skew."""
    user_result = F.get("users", "place")
    outcome = (
        F.when(F.col("call_id").isNull(), "PENDING")
        .when(F.col("failed"), "FAILED")
        .when(~F.array_size("users").eqNullSafe(F.col("batch_rows")), "UNCONFIRMED")
        .when(user_result["responseStatus"] == "SUCCESS", "IMPORTED")
        .otherwise("REFUSED")
    )
    error_type = F.when(outcome == "REFUSED", F.get(user_result["errors"], 0)["type"])
    return (
        _assign_batch_positions(rows, batch_size)
        .join(_get_latest_responses(calls), _BATCH_KEY, "left")
        .withColumns({"outcome": outcome, "error_type": error_type})
        .select("row_id", *_BATCH_KEY, "call_id", "outcome", "error_type")
    )


def user_import_reconcile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_size: int = rules.IMPORT_BATCH_SIZE,
) -> DataFrame:
    """Reconcile import rows with the recorded CDMS responses, and write the rows left to import.

    A batch response has one element per row, in order. A row is PENDING if there is no response,
    FAILED if its whole batch failed, UNCONFIRMED if the response is malformed or has the wrong
    length, and otherwise IMPORTED or REFUSED. Appends failed and refused rows to ``failure_log``,
    once per response even with concurrent runs, and overwrites ``rows_to_import``. Returns the
    outcomes.
    """
    output = resolve_output_folder(spark, output)
    rows = read_table(spark, source, "import_rows")
    outcomes = stage(
        reconcile_imports(rows, read_table(spark, source, "import_calls"), batch_size)
    )
    failures = outcomes.filter("outcome IN ('FAILED', 'REFUSED')")
    AppendLog(spark, f"{output}/failure_log").append_new(failures)
    remaining_rows = rows.join(
        outcomes.filter("outcome != 'IMPORTED'").drop("upload_id"), "row_id"
    )
    output_cols = (
        "row_id",
        "upload_id",
        "outcome",
        "error_type",
        *rules.TEMPLATE_COLUMNS,
    )
    replace_table(remaining_rows.select(*output_cols), f"{output}/rows_to_import")
    return outcomes
