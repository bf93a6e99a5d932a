"""End-to-end onboarding pipeline for site staff."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.template import build_template_columns
from trialsync.functions.text import tidy
from trialsync.operators.increment import sync_increment
from trialsync.operators.payloads import build_batch_payloads, assign_batch_numbers
from trialsync.operators.running import GroupOrder
from trialsync.operators.validation import validate_rows, build_login_roster
from trialsync.plans.persons.template import changed_import_lines
from trialsync.sources.site_lists import get_active_study_sites
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_lines, write_table
from trialsync.storage.sync_state import Run, SyncState
from trialsync.storage.workspace import resolve_output_folder, stage


def person_onboarding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fallback: str = rules.FIRST_WATERMARK,
    role_map: Mapping[str, str] = rules.ROLE_MAP,
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
    batch_size: int = rules.IMPORT_BATCH_SIZE,
) -> DataFrame:
    """Sync changed site staff, validate against live CDMS data and batch the valid rows by study.

    Writes this run's partition of ``payloads`` and ``failing_rows`` before advancing the watermark
    in ``state``. Invalid rows do not block valid ones. Returns each row's validation code and
    batch number.
    """
    output = resolve_output_folder(spark, output)
    study_sites = get_active_study_sites(
        *(read_table(spark, source, t) for t in ("cdms_studies", "sites"))
    )
    roster = build_login_roster(read_table(spark, source, "user_accounts"))
    is_valid = F.col("code") == "OK"

    def validate_and_batch(run: Run) -> DataFrame:
        import_rows = stage(
            changed_import_lines(spark, source, run.watermark_before, role_map)
        )
        order = GroupOrder.of(
            import_rows.withColumn("study", tidy("study")), ["study"], "id"
        )
        passthrough_columns = import_rows.drop("id", "user_name", "study").columns
        validated = validate_rows(
            import_rows, ["id"], study_sites, roster, keep=passthrough_columns
        ).drop("errors")
        return stage(
            assign_batch_numbers(
                order.hold(validated), order, batch_size, only=is_valid
            )
        )

    def export(rows: DataFrame, run: Run) -> None:
        template = rows.select(
            "id", "code", "detail", "batch_no", *build_template_columns(constants)
        )
        payloads = build_batch_payloads(template.filter(is_valid), "study", "id")
        write_lines(payloads, "payload", f"{output}/payloads/run_no={run.run_no}")
        invalid_rows = template.filter(~is_valid).drop("batch_no")
        write_table(invalid_rows, f"{output}/failing_rows/run_no={run.run_no}")

    rows, _ = sync_increment(
        SyncState(spark, f"{output}/state", fallback), validate_and_batch, export
    )
    return rows.select("id", "user_name", "study", "site_access", "code", "batch_no")
