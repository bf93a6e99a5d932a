"""Second stage of study creation: reconcile requests against recorded calls and the registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import is_pending_cdms_link
from trialsync.functions.text import tidy
from trialsync.operators.joins import join_lookup
from trialsync.plans.creation.requests import log_failures, read_requests, request_body
from trialsync.sources.calls import parse_calls
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_lines
from trialsync.storage.workspace import materialize, resolve_output_folder


def mark_registered(rows: DataFrame, cdms_studies: DataFrame) -> DataFrame:
    """Add ``in_registry``: whether CDMS has a study with this exact name, regardless of status."""
    registered_names = cdms_studies.select(
        F.col("name__v").alias("study_master_name")
    ).distinct()
    joined = join_lookup(
        rows,
        registered_names.withColumn("in_registry", F.lit(True)),
        ["study_master_name"],
    )
    return joined.fillna({"in_registry": False})


def _last_call(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("call_id")))


def _last_creation_accepted() -> Column:
    is_creation = F.col("call_kind") == "create"
    last_accepted_id = _last_call(is_creation & (F.col("http_status") == 200))
    return (last_accepted_id == _last_call(is_creation)).alias("accepted")


def _reconcile_creations(
    spark: SparkSession, source: str, organization: str = rules.SPONSOR
) -> DataFrame:
    join_keys = ["file_id", "study_master_name"]
    expired_on_last_call = _last_call(F.col("session_expired")).eqNullSafe(
        F.max("call_id")
    )
    was_attempted = F.bool_or(F.col("call_kind") == "create") & ~expired_on_last_call
    # Only a 401 can indicate an expired session, so skip parsing other response bodies.
    unauthorized_body = F.when(F.col("http_status") == 401, F.col("body"))
    calls = parse_calls(
        read_table(spark, source, "create_calls").withColumn("body", unauthorized_body)
    )
    attempts = calls.groupBy(*join_keys).agg(
        was_attempted.alias("attempted"), _last_creation_accepted()
    )

    requests = join_lookup(
        read_requests(spark, source, organization), attempts, join_keys
    )
    outcome = (
        F.when(F.col("decision") == "REJECT", "REJECTED")
        .when(~F.col("attempted").eqNullSafe(True), "NOT_ATTEMPTED")
        .when(F.col("in_registry"), "VERIFIED")
        .otherwise("FAILED")
    )
    failure_reason = F.when(F.col("accepted"), rules.CREATED_NOT_FOUND).otherwise(
        rules.REQUEST_FAILED
    )
    reason = F.when(outcome == "FAILED", failure_reason).otherwise(F.col("reason"))
    requests = mark_registered(requests, read_table(spark, source, "cdms_studies"))
    return requests.withColumns({"outcome": outcome, "reason": reason})


def study_create_reconcile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile creation requests against the recorded calls and the registry, and log failures.

    A study in the registry counts as created even if its call failed. A request interrupted by an
    expired session is NOT_ATTEMPTED and does not count as a failure. Appends to ``failure_log``.
    """
    columns = (
        "file_id",
        "row_no",
        "study_master_name",
        "external_id",
        "outcome",
        "reason",
    )
    outcomes = materialize(_reconcile_creations(spark, source).select(*columns))
    log_failures(outcomes, resolve_output_folder(spark, output))
    return outcomes


def waiting_requests(spark: SparkSession, source: str, organization: str) -> DataFrame:
    """Return the first unattempted request for each unregistered study name."""
    first_request = F.min(
        F.struct("file_id", "row_no", "external_id", "organization_name")
    )
    return (
        _reconcile_creations(spark, source, organization)
        .filter((F.col("outcome") == "NOT_ATTEMPTED") & ~F.col("in_registry"))
        .groupBy("study_master_name")
        .agg(first_request.alias("first"), F.count("*").alias("waiting_requests"))
        .select("study_master_name", "first.*", "waiting_requests")
    )


def study_create_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    organization: str = rules.SPONSOR,
) -> DataFrame:
    """List the studies still pending after session expiry, deduplicated by name.

    Overwrites ``waiting_requests`` with one JSON body per line.
    """
    pending_requests = materialize(waiting_requests(spark, source, organization))
    path = f"{resolve_output_folder(spark, output)}/waiting_requests"
    write_lines(pending_requests.select(request_body()), "body", path)
    return pending_requests.drop("organization_name")


def registry_lookup_results(spark: SparkSession, source: str) -> DataFrame:
    """Return each recorded lookup result alongside the study's current registration status."""
    calls = read_table(spark, source, "create_calls").filter(
        F.col("call_kind") == "verify"
    )
    fault = F.col("fault")
    error = F.when(
        fault == "HTTP_ERROR", F.format_string("HTTP %d", "http_status")
    ).when(fault != "API_ERROR", fault)
    lookups = parse_calls(calls).select(
        "call_id",
        "study_master_name",
        error.alias("lookup_error"),
        "match_count",
        (F.col("match_count") > 0).alias("found"),
    )
    flagged_lookups = mark_registered(
        lookups.distinct(), read_table(spark, source, "cdms_studies")
    )
    return flagged_lookups.select(*lookups.columns, "in_registry")


def study_provisioning_status(spark: SparkSession, source: str) -> DataFrame:
    """Report the stage of each study pending a CDMS link, from creation calls and the registry."""
    studies = read_table(spark, source, "ctms_studies").filter(is_pending_cdms_link())
    studies = studies.select(
        "id", "global_id__sys", tidy("name__v").alias("study_master_name")
    )
    attempts = (
        read_table(spark, source, "create_calls")
        .filter(F.col("call_kind") == "create")
        .groupBy("study_master_name")
        .agg(
            F.count_distinct("call_id").alias("create_attempts"),
            F.max("called_at").alias("last_attempt_at"),
            _last_creation_accepted(),
        )
    )
    studies_with_attempts = join_lookup(studies, attempts, ["study_master_name"])
    stage = (
        F.when(
            (F.col("study_master_name") == "") | (tidy("global_id__sys") == ""),
            "INVALID",
        )
        .when(F.col("in_registry"), "REGISTERED")
        .when(F.col("create_attempts").isNull(), "NOT_SENT")
        .when(F.col("accepted"), "CREATED_NOT_FOUND")
        .otherwise("REQUEST_FAILED")
    )
    return mark_registered(
        studies_with_attempts, read_table(spark, source, "cdms_studies")
    ).select(
        "id",
        F.col("study_master_name").alias("study"),
        F.zeroifnull("create_attempts").alias("create_attempts"),
        "last_attempt_at",
        stage.alias("stage"),
    )
