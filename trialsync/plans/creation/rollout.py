"""End-to-end CDMS rollout: sync studies and staff, create and verify studies, and import users."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import tidy
from trialsync.operators.joins import join_lookup
from trialsync.operators.parallel import run_in_parallel
from trialsync.operators.payloads import parse_payload_users, read_payloads
from trialsync.operators.running import GroupOrder
from trialsync.plans.creation.delivery import Delivery
from trialsync.plans.creation.onboarding import study_onboarding
from trialsync.plans.creation.outbox import ENDPOINTS
from trialsync.plans.creation.reconcile import waiting_requests
from trialsync.plans.creation.requests import log_failures, read_request_bodies
from trialsync.plans.creation.sending import RateLimits
from trialsync.plans.persons.onboarding import person_onboarding
from trialsync.plans.templates.validate import failing_uploads, file_order
from trialsync.session import get_group_rows_per_task
from trialsync.sources.remote import Client, HttpClient
from trialsync.sources.tables import read_table
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import materialize, stage

_ITEM_KEY = ["kind", "item"]


def roll_out(
    spark: SparkSession,
    source: str,
    output: str,
    connect: Callable[[], Client],
    pace: RateLimits,
    *,
    organization: str = rules.SPONSOR,
    imports_as_csv: bool = False,
    endpoints: Mapping[str, str] = ENDPOINTS,
) -> DataFrame:
    """Run the :func:`cdms_rollout` pipeline with the given client factory."""
    delivery = Delivery(spark, output, endpoints, repeat_doubtful=False)
    uploads, staff, _ = run_in_parallel(
        spark,
        [
            partial(_released_rows, spark, source),
            partial(_staff_batches, spark, source, f"{output}/staff"),
            partial(_record_studies, spark, source, delivery, organization),
        ],
    )

    is_session_valid = delivery.send_studies(connect, pace)
    studies = stage(delivery.studies())
    is_failed = F.col("outcome").isin(rules.CREATED_NOT_FOUND, rules.REQUEST_FAILED)
    failures = studies.filter(is_failed).withColumnRenamed("outcome", "reason")
    compute_hold_status = partial(_with_hold_status, uploads, staff, studies)
    imports, _ = run_in_parallel(
        spark, [compute_hold_status, partial(log_failures, failures, output)]
    )

    held_items = stage(imports.filter("held").select(*_ITEM_KEY))
    eligible_rows, eligible_staff = (
        join_lookup(df, held_items, _ITEM_KEY, "left_anti") for df in (uploads, staff)
    )
    order = _upload_order(spark, source, imports)
    delivery.outbox.add_import_rows(eligible_rows, as_csv=imports_as_csv, order=order)
    delivery.outbox.add_payloads(eligible_staff, as_csv=imports_as_csv)
    if is_session_valid:
        delivery.send_imports(connect, pace, studies=studies)

    outcome = (
        F.when(F.col("held"), "HELD")
        .when(F.col("pending"), "PENDING")
        .otherwise("SENT")
    )
    imports = join_lookup(imports, _pending_items(delivery), _ITEM_KEY)
    return imports.select(*_ITEM_KEY, "user_count", outcome.alias("outcome")).union(
        studies.select(F.lit("STUDY"), "study_master_name", F.lit(0), "outcome")
    )


def _existing_export_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return ``[folder]``, or ``[]`` if it is missing because all increments so far were empty."""
    return [folder] if Folder(spark, folder).exists() else []


def _record_studies(
    spark: SparkSession, source: str, delivery: Delivery, organization: str
) -> None:
    folder = f"{delivery.output}/studies"
    sync_studies = partial(
        study_onboarding, spark, source, folder, organization=organization
    )
    _, pending_requests = run_in_parallel(
        spark, [sync_studies, partial(waiting_requests, spark, source, organization)]
    )
    requests = pending_requests.unionByName(
        read_request_bodies(spark, _existing_export_paths(spark, f"{folder}/requests")),
        allowMissingColumns=True,
    )
    delivery.outbox.add_studies(requests, read_table(spark, source, "cdms_studies"))


def _released_rows(spark: SparkSession, source: str) -> DataFrame:
    invalid_uploads = stage(failing_uploads(spark, source))
    rows = join_lookup(
        read_table(spark, source, "import_rows"),
        invalid_uploads,
        ["upload_id"],
        "left_anti",
    )
    return rows.withColumns(
        {"kind": F.lit("UPLOAD"), "item": F.col("upload_id").cast("string")}
    )


def _staff_batches(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Sync staff and return the valid batches of all runs, since earlier ones may still be held."""
    person_onboarding(spark, source, folder)
    batches = read_payloads(spark, _existing_export_paths(spark, f"{folder}/payloads"))
    users = F.col("users")
    return stage(
        batches.withColumn("users", parse_payload_users("request")).select(
            *batches.columns,
            F.lit("STAFF").alias("kind"),
            tidy(F.get(users, 0)["Study"]).alias("item"),
            F.size(users).alias("user_count"),
        )
    )


def _with_hold_status(
    uploads: DataFrame, staff: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return each import's ``user_count`` and whether it is ``held`` by an unverified study."""
    unverified_studies = studies.filter("outcome != 'VERIFIED'").select(
        F.col("study_master_name").alias("study"), F.lit(True).alias("waits")
    )
    dependencies = uploads.select(
        *_ITEM_KEY, tidy("study").alias("study"), F.lit(1).alias("user_count")
    )
    dependencies = dependencies.union(
        staff.select(*_ITEM_KEY, F.col("item").alias("study"), "user_count")
    )
    return materialize(
        join_lookup(dependencies, unverified_studies, ["study"])
        .groupBy(*_ITEM_KEY)
        .agg(
            F.sum("user_count").alias("user_count"),
            (F.count("waits") > 0).alias("held"),
        )
    )


def _upload_order(spark: SparkSession, source: str, imports: DataFrame) -> GroupOrder:
    """Build the ordering of eligible rows, with split points for uploads too large for one task.

    Sizes are known, so only oversized uploads are sampled. If there are none, Spark skips the scan.
    """
    eligible_uploads = imports.filter("kind = 'UPLOAD' AND NOT held")
    large_uploads = stage(
        eligible_uploads.filter(
            F.col("user_count") > get_group_rows_per_task(spark)
        ).select("item")
    )
    join_condition = F.col("upload_id").eqNullSafe(F.col("item").cast("bigint"))
    rows = read_table(spark, source, "import_rows")
    return file_order(rows.join(large_uploads, join_condition, "left_semi"))


def _pending_items(delivery: Delivery) -> DataFrame:
    upload_id = F.col("source_id").cast("string")
    return (
        delivery.pending(delivery.outbox.imports())
        .select(
            F.when(upload_id.isNull(), "STAFF").otherwise("UPLOAD").alias("kind"),
            F.coalesce(upload_id, F.get("studies", 0)).alias("item"),
            F.lit(True).alias("pending"),
        )
        .distinct()
    )


def cdms_rollout(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    base_url: str,
    session_file: str,
    imports_as_csv: bool = False,
    endpoints: Mapping[str, str] = ENDPOINTS,
    organization: str = rules.SPONSOR,
    calls_per_second: float = RateLimits.calls_per_second,
    connections: int = RateLimits.connections,
    verify_after_seconds: float = RateLimits.verify_after_seconds,
    wave_seconds: float = RateLimits.wave_seconds,
) -> DataFrame:
    """Create and verify the studies missing from CDMS, then import the eligible validated users.

    Syncs studies and staff into ``studies`` and ``staff`` and validates the uploads before sending
    anything. Each study name is created once and then looked up. A STUDY is PENDING until both
    calls have a response, then VERIFIED if the lookup found it; otherwise it fails with an entry in
    ``failure_log``. An UPLOAD, or a study's STAFF, is HELD while any of its studies is unverified,
    and otherwise SENT regardless of the response, which ``user_import_reconcile`` evaluates.

    An expired session stops the run and leaves the rest PENDING. Renew the ``session_file`` and
    rerun to send items that are new, pending or no longer held, and to retry inconclusive lookups.
    """
    report = roll_out(
        spark,
        source,
        output,
        partial(HttpClient, base_url, session_file),
        RateLimits(calls_per_second, connections, verify_after_seconds, wave_seconds),
        organization=organization,
        imports_as_csv=imports_as_csv,
        endpoints=endpoints,
    )
    Delivery(spark, output).publish()
    return report
