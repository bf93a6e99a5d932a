"""Incremental study sync."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.studies import is_pending_cdms_link, study_class
from trialsync.operators.increment import sync_in_one_scan
from trialsync.operators.joins import join_lookup
from trialsync.sources.schemas import STUDY_FIELDS
from trialsync.sources.tables import read_table
from trialsync.storage.files import empty_dataframe, read_csv, string_schema, write_csv
from trialsync.storage.folder import Folder
from trialsync.storage.sync_state import Run, SyncState
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import resolve_output_folder


def export_columns(organizations: Column, irt_partners: Sequence[str]) -> list[Column]:
    """Return the 19 study export columns, with the study class in ``organization_names``."""
    class_col = study_class(organizations, irt_partners).alias("organization_names")
    return [
        class_col if name == "organization_names" else F.col(name)
        for name in STUDY_FIELDS
    ]


def pending_studies(studies: DataFrame, irt_partners: Sequence[str]) -> DataFrame:
    """Return export rows for the CTMS studies that are pending a CDMS link."""
    organizations = F.col("organization_names.data.name__v")
    return studies.filter(is_pending_cdms_link()).select(
        *export_columns(organizations, irt_partners)
    )


def sync_studies(
    studies: DataFrame,
    state: SyncState,
    export_path: str,
    *,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS,
    keep_exports: bool = False,
    exported: AppendLog | None = None,
) -> tuple[DataFrame, Run]:
    """Export pending studies modified after the watermark, and return them with the run.

    If a log of ``exported`` versions is given, also include studies modified exactly at the
    watermark, unless that version has already been exported.
    """
    modified_at = F.col("modified_date__v")
    version_key = ["id", "modified_date__v"]

    def select_changes(run: Run) -> DataFrame:
        changed = studies.filter(modified_at > run.watermark_before)
        if exported:
            exported_versions = exported.read(
                studies.select(*version_key).schema, before=run.run_no
            )
            ties = studies.filter(modified_at == run.watermark_before).join(
                exported_versions, version_key, "left_anti"
            )
            changed = changed.unionByName(ties)
        return pending_studies(changed, irt_partners)

    def write_export(
        rows: DataFrame, run: Run, may_publish: Callable[[], bool]
    ) -> None:
        path = f"{export_path}/run_no={run.run_no}" if keep_exports else export_path
        write_csv(rows, path, may_publish)
        if exported and may_publish():
            exported.append(rows.select(*version_key), run.run_no)

    return sync_in_one_scan(state, select_changes, write_export)


def read_retained_exports(state: SyncState, export_path: str) -> DataFrame:
    """Read retained exports of runs that committed a watermark, with run number and watermarks."""
    columns = [*STUDY_FIELDS, "run_no"]
    if Folder(state.spark, export_path).exists():
        exports = read_csv(state.spark, export_path, columns)
    else:
        exports = empty_dataframe(state.spark, string_schema(columns))
    exports = exports.withColumn("run_no", F.col("run_no").cast("int"))
    return join_lookup(exports, state.watermark_moves(), ["run_no"], "inner")


def study_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    fallback: str = rules.FIRST_WATERMARK,
    irt_partners: Sequence[str] = rules.IRT_PARTNERS,
    keep_exports: bool = False,
    catch_ties: bool = False,
) -> DataFrame:
    """Export changed CTMS studies that are pending a CDMS link, classified by their partners.

    Overwrites ``studies_csv``, or adds a partition for this run if ``keep_exports`` is set. The
    watermark and run history are stored in ``state``; ``fallback`` is used if the watermark is
    missing or unreadable. ``catch_ties`` also exports late-arriving studies whose timestamp equals
    the watermark. Returns the exported studies and the new watermark.
    """
    output = resolve_output_folder(spark, output)
    studies, run = sync_studies(
        read_table(spark, source, "ctms_studies"),
        SyncState(spark, f"{output}/state", fallback),
        f"{output}/studies_csv",
        irt_partners=irt_partners,
        keep_exports=keep_exports,
        exported=(
            AppendLog(spark, f"{output}/exported_versions") if catch_ties else None
        ),
    )
    return studies.select(
        "id",
        "name__v",
        "global_id__sys",
        "protocol_title__clin",
        "modified_date__v",
        F.col("organization_names").alias("study_class"),
        F.lit(run.watermark_after).alias("new_watermark"),
    )
