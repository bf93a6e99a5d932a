"""End-to-end provisioning: validate inputs, send eligible calls, and reconcile the responses."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.joins import join_lookup
from trialsync.operators.parallel import run_in_parallel
from trialsync.operators.payloads import read_payloads
from trialsync.plans.creation.delivery import Delivery
from trialsync.plans.creation.outbox import ENDPOINTS
from trialsync.plans.creation.reconcile import waiting_requests
from trialsync.plans.creation.requests import read_request_bodies
from trialsync.plans.creation.sending import TERMINAL_OUTCOMES, RateLimits
from trialsync.plans.templates.validate import failing_uploads
from trialsync.sources.calls import parse_calls
from trialsync.sources.remote import HttpClient
from trialsync.sources.tables import read_table
from trialsync.storage.workspace import materialize, stage


def provision(
    spark: SparkSession,
    source: str,
    delivery: Delivery,
    send: Callable[[], None],
    *,
    organization: str = rules.SPONSOR,
    request_folders: Sequence[str] = (),
    payload_folders: Sequence[str] = (),
    imports_as_csv: bool = False,
) -> DataFrame:
    """Record the calls for :func:`cdms_provisioning`, ``send`` them, and reconcile responses."""

    def record_studies() -> None:
        requests = waiting_requests(spark, source, organization).unionByName(
            read_request_bodies(spark, request_folders), allowMissingColumns=True
        )
        delivery.outbox.add_studies(requests, read_table(spark, source, "cdms_studies"))

    def record_imports() -> DataFrame:
        invalid_uploads = stage(failing_uploads(spark, source))
        rows = read_table(spark, source, "import_rows")
        valid_rows = join_lookup(rows, invalid_uploads, ["upload_id"], "left_anti")
        delivery.outbox.add_import_rows(valid_rows, as_csv=imports_as_csv)
        if payload_folders:
            delivery.outbox.add_payloads(read_payloads(spark, payload_folders))
        return invalid_uploads

    _, invalid_uploads = run_in_parallel(spark, [record_studies, record_imports])
    send()
    status = materialize(delivery.status())
    upload_outcomes = _upload_outcomes(status, invalid_uploads)
    return _study_outcomes(status).unionByName(
        upload_outcomes, allowMissingColumns=True
    )


def _study_outcomes(status: DataFrame) -> DataFrame:
    is_accepted = (F.col("call_kind") == "create") & (F.col("outcome") == "DELIVERED")
    outcome = (
        F.when(~F.bool_and(F.col("outcome").isin(*TERMINAL_OUTCOMES)), "WAITING")
        .when(
            F.bool_or((F.col("call_kind") == "verify") & (F.col("match_count") > 0)),
            "VERIFIED",
        )
        .when(F.bool_or(is_accepted), "CREATED_NOT_FOUND")
        .otherwise("REQUEST_FAILED")
    )
    return (
        parse_calls(status.filter(F.col("call_kind") != "import"))
        .groupBy(F.lit("study").alias("kind"), "study_master_name")
        .agg(outcome.alias("outcome"), F.sum("attempts").alias("attempts"))
    )


def _upload_outcomes(status: DataFrame, invalid_uploads: DataFrame) -> DataFrame:
    batches = status.filter("call_kind = 'import'").select(
        "source_id", "outcome", "attempts"
    )
    outcome = (
        F.when(F.bool_or(F.col("outcome") == "INVALID"), "INVALID")
        .when(F.bool_or(F.col("outcome") == "REFUSED"), "REFUSED")
        .when(F.bool_or(F.col("outcome") == "UNCONFIRMED"), "UNCONFIRMED")
        .when(F.bool_and(F.col("outcome") == "DELIVERED"), "IMPORTED")
        .otherwise("WAITING")
    )
    return (
        batches.union(invalid_uploads.select("upload_id", F.lit("INVALID"), F.lit(0)))
        .groupBy(F.lit("upload").alias("kind"), F.col("source_id").alias("upload_id"))
        .agg(outcome.alias("outcome"), F.sum("attempts").alias("attempts"))
    )


def cdms_provisioning(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    base_url: str,
    session_file: str,
    request_folders: Sequence[str] = (),
    payload_folders: Sequence[str] = (),
    imports_as_csv: bool = False,
    endpoints: Mapping[str, str] = ENDPOINTS,
    organization: str = rules.SPONSOR,
    calls_per_second: float = RateLimits.calls_per_second,
    connections: int = RateLimits.connections,
    verify_after_seconds: float = RateLimits.verify_after_seconds,
    wave_seconds: float = RateLimits.wave_seconds,
) -> DataFrame:
    """Send pending studies and valid uploads to CDMS, and report the outcomes.

    ``request_folders`` adds the ``requests`` of ``study_onboarding``. ``payload_folders`` adds the
    ``payloads`` of ``person_onboarding``, which are reported together without an upload id. With
    ``imports_as_csv``, uploads use the CSV hand-off format. Delivery works as in ``cdms_delivery``.

    A study is VERIFIED if the lookup found it, even if creation was refused; otherwise it is
    WAITING, CREATED_NOT_FOUND or REQUEST_FAILED. An upload is INVALID, REFUSED, UNCONFIRMED
    (malformed response; the next run retries the call), IMPORTED or WAITING.
    """
    delivery = Delivery(spark, output, endpoints)
    rate_limits = RateLimits(
        calls_per_second, connections, verify_after_seconds, wave_seconds
    )
    report = provision(
        spark,
        source,
        delivery,
        partial(
            delivery.send, partial(HttpClient, base_url, session_file), rate_limits
        ),
        organization=organization,
        request_folders=request_folders,
        payload_folders=payload_folders,
        imports_as_csv=imports_as_csv,
    )
    delivery.publish()
    return report
